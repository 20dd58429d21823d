import os
import sys
import time
from datetime import datetime, timezone

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from chatpulse.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("chatpulse-tests", master="local[4]", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def as_set(records, cols):
    out = []
    for r in records:
        d = r.asDict() if hasattr(r, "asDict") else r
        out.append(tuple(norm(d[c]) for c in cols))
    return out


def same_rows(df, expected, cols=None):
    cols = cols or df.columns
    got = sorted(as_set(df.collect(), cols), key=repr)
    want = sorted(as_set(expected, cols), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
