"""Repeated lines go, first occurrences and other lines stay."""

import random
import re

import duckdb
import numpy as np

from ledgerline.llm import arrays, lines, queries
from tests.llm import cases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _key(line):
    return " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", line.translate(LOWER)))


def test_exact_copies_across_documents(spark):
    a, b, c = (" ".join(cases.words(i, 12)) for i in range(3))
    texts = [f"{a}\n{b}\nshort one\n", f"short one\n{a[0].upper()}{a[1:]}!\n{c}\n\n{c}", f"{b}", None, "", "\n\n"]
    rows = {r.doc_id: r for r in lines.drop_repeated_lines(cases.documents(spark, texts, clash=True)).collect()}
    assert [rows[i].text for i in range(6)] == [texts[0], f"short one\n{c}\n", "", None, "", "\n\n"]
    assert [rows[i].removed_lines for i in range(6)] == [0, 2, 1, 0, 0, 0]


def test_near_copies(spark):
    own = [cases.words(i, 40) for i in range(60)]
    changed = [[*words[:20], "changed", *words[21:]] for words in own]
    texts = [" ".join(words) for words in own + changed]
    rows = {r.doc_id: r for r in lines.drop_repeated_lines(cases.documents(spark, texts)).collect()}
    assert all(rows[i].removed_lines == 0 for i in range(60))  # unlike lines and first occurrences
    assert all(rows[i].removed_lines == 1 for i in range(60, 120))


def test_no_near_copy_is_missed(spark):
    """Made-up lines with as many edits as near copies may have."""
    own, copies = [], []
    for seed, size in enumerate([6, 9, 10, 14, 19, 24, 49, 100, 300] * 8):
        words, draw = [f"{word}{seed}" for word in cases.words(seed, size)], random.Random(seed)
        own.append(" ".join(words))
        for at in sorted(draw.sample(range(size), size // 5), reverse=True):
            words[at:at + 1] = draw.choice([["new"], ["new"], []])
        copies.append(" ".join(words))
    rows = {r.doc_id: r.removed_lines for r in lines.drop_repeated_lines(cases.documents(spark, own + copies)).collect()}
    assert [rows[i] for i in range(len(rows))] == [0] * len(own) + [1] * len(copies)


def test_few_words_and_scripts_without_spaces(spark):
    """Made-up lines: repeats go by their letters, not by the number of words that spaces part."""
    chinese = "".join(chr(0x4E00 + 37 * i) for i in range(40))
    near, other = f"{chinese[:10]}\u3042{chinese[11:]}", "".join(chr(0x6E00 + 41 * i) for i in range(40))
    texts = ["Terms of service\nyes", f"{chinese}\nno", "terms of service!\nyes", f"{chinese}\nno", f"{near}\nno", f"{other}\nno", "Uncharacteristically", "Uncharacteristically"]
    rows = {r.doc_id: r.text for r in lines.drop_repeated_lines(cases.documents(spark, texts)).collect()}
    assert [rows[i] for i in range(8)] == [*texts[:2], "yes", "no", "no", texts[5], texts[6], ""]


def test_whole_table(spark, sf001):
    before = {r.doc_id: r.text or "" for r in queries.read(spark, sf001, "documents").collect()}
    after = {r.doc_id: r for r in queries.deduplicated_lines(spark, sf001).collect()}
    assert after.keys() == before.keys()
    seen, removed = set(), []
    for i in sorted(before):
        rest = (after[i].text or "").split("\n")
        at = 0
        for line in before[i].split("\n"):
            key = _key(line)
            if at < len(rest) and rest[at] == line and (key not in seen or key.count(" ") < 4):
                at += 1
            elif key not in seen:
                removed.append(key)
            seen.add(key)
        assert at == len(rest) or after[i].removed_lines  # what is left is a subsequence
    # What goes without an exact copy before it has a near one.
    con = duckdb.connect()
    con.execute("CREATE TABLE seen AS SELECT unnest(?) AS line", [sorted(x for x in seen if x.count(" ") >= 4)])
    for key in removed[:40]:
        assert con.execute("SELECT count(*) FROM seen WHERE line <> $1 AND levenshtein(line, $1) <= 0.4 * length($1)", [key]).fetchone()[0]


def test_odd_rows(spark):
    docs = cases.odd_documents(spark)
    rest = lines.drop_repeated_lines(docs)
    assert rest.columns == [*docs.columns, "removed_lines"] and rest.count() == docs.count()
    assert sorted(r.doc_id for r in rest.where("removed_lines > 0").collect()) == [12, 13]
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_text_of_very_many_repeated_lines(spark):
    line = " ".join(cases.words(9, 8))
    row = lines.drop_repeated_lines(cases.documents(spark, ["\n".join([line] * 100_000 + ["end"])])).first()
    assert (row.text, row.removed_lines) == (f"{line}\nend", 99_999)


def test_repeated_words_do_not_cancel_out():
    """Lines of other words are told apart without comparing them, also where each word comes an even number of times."""
    words = np.repeat(arrays.mix(np.arange(10)), 14)
    one, other = lines._parities(words, np.array([70, 70]))
    assert 2 * lines._edits(70, 80) < np.bitwise_count(one ^ other).sum() <= 140


def test_quoted_passages_do_not_bring_lines_together(spark, monkeypatch):
    """Made-up lines that quote one passage and have nothing else in common."""
    draw, passage = random.Random(5), " ".join(f"quoted{i}" for i in range(12))
    texts = [" ".join([*(f"word{draw.randrange(20)}" for _ in range(15)), passage, *(f"word{draw.randrange(20)}" for _ in range(15))]) for _ in range(200)]
    sizes, link = [], lines.linked_groups

    def linked(tiles, *rest):
        sizes.extend(r["count"] for r in tiles.groupBy("tile").count().collect())
        return link(tiles, *rest)

    monkeypatch.setattr(lines, "linked_groups", linked)
    assert lines.drop_repeated_lines(cases.documents(spark, texts)).where("removed_lines > 0").count() == 0
    assert max(sizes) < 20


def test_long_lines_are_told_apart_without_comparing_them():
    words = arrays.mix(np.arange(2000))
    one, other = lines._parities(words, np.array([1000, 1000]), lines.WIDE)
    assert 2 * lines._edits(1000, 80) < np.bitwise_count(one ^ other).sum() <= 2000


def test_texts_stay_in_spark(spark, capsys):
    """Whole texts in Python workers would take much of an executor's memory."""
    rest = lines.drop_repeated_lines(cases.documents(spark, ["one two three four five\n\nno"] * 2 + [None]))
    rest.explain()
    assert "MapInArrow" not in capsys.readouterr().out
    assert [r.text for r in rest.orderBy("doc_id").collect()] == ["one two three four five\n\nno", "\nno", None]
