"""Per-partition pandas steps run inside Spark tasks through ``mapInPandas``.

The module is registered with PySpark's cloudpickle to travel *by value*:
executors receive the functions' code with each task and need no copy of
this package installed. Keep it self-contained (imports inside functions).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

STEP_SCHEMA = ("kind string, part int, website_session_id bigint, "
               "from_url string, to_url string")


def consecutive_pages(batches):
    """Within one sorted partition: consecutive same-visit page pairs, plus its first and last row.

    Input batches carry ``website_session_id``, ``url_key`` and ``part`` (the
    partition id) in ``(visit, time, id)`` order; the last row of a batch is
    carried into the next one.
    """
    import pandas as pd

    columns = ["kind", "part", "website_session_id", "from_url", "to_url"]
    previous = first = part = None
    for batch in batches:
        if batch.empty:
            continue
        part = int(batch["part"].iloc[0])
        visits = batch["website_session_id"].to_numpy()
        urls = batch["url_key"].to_numpy(dtype=object)
        if first is None:
            first = (visits[0], urls[0])
        same = visits[1:] == visits[:-1]
        out = pd.DataFrame({"kind": "pair", "part": part,
                            "website_session_id": visits[1:][same],
                            "from_url": urls[:-1][same], "to_url": urls[1:][same]},
                           columns=columns)
        if previous is not None and previous[0] == visits[0]:
            carried = pd.DataFrame([("pair", part, visits[0], previous[1], urls[0])],
                                   columns=columns)
            out = pd.concat([carried, out], ignore_index=True)
        previous = (visits[-1], urls[-1])
        if len(out):
            yield out
    if first is not None:
        yield pd.DataFrame([("first", part, first[0], first[1], None),
                            ("last", part, previous[0], previous[1], None)], columns=columns)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
