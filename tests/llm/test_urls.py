"""URL verdicts against a plain loop over the rules."""

import re

from ledgerline.llm import queries, urls

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _judge(url, rules):
    rest = url.partition("://")[2] if url and "://" in url else ""
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    host = host.translate(LOWER)
    fits = [(len(h) + len(p), len(h), v == "block", h + p, v) for h, p, v in rules
            if None not in (h, p, v) and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def _check(spark, pages, rules):
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = sorted(map(tuple, urls.judge_urls(pages, listed).collect()), key=repr)
    assert got == sorted(((r.page_id, *_judge(r.url, rules)) for r in pages.collect()), key=repr)


def test_whole_table(spark, sf001):
    pages = queries.read(spark, sf001, "pages")
    _check(spark, pages, queries.URL_RULES)
    assert queries.url_verdicts(spark, sf001).count() == pages.count()


def test_odd_urls(spark):
    rules = [*queries.URL_RULES, ("com", "/", "block"), ("a.b", "", "block"), (None, "/", "block"), ("", "", "allow"), ("net", "/é", "block")]
    odd = [None, "", "no scheme", "http://", "http://COM/", "http://com", "http://www.EXAMPLE.com/en/x", "https://x.example.com/en/?a=://b.net/es/", "http://x.net/es",
           "http://x.net/es/#/fr/", "http://a.b", "http://x.a.b?q", "http://xa.b/", "http://..com/", "x://y://z.com/", "http://İ.com/É", "http://q.net/éa", "http://h\n.com/\nen/",
           "http://" + "a." * 3000 + "com/" + "p" * 9000]
    pages = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate([*odd, *odd[:5]])] + [(None, "http://b.com/", "x", "y")] * 2,
                                  "page_id long, url string, host string, digest string")
    _check(spark, pages, rules)
    _check(spark, pages, [])
    _check(spark, pages.limit(0), rules)


def test_stays_in_the_jvm(spark, sf001):
    plan = queries.url_verdicts(spark, sf001)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
