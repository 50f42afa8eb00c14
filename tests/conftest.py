import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from spanscope.schema import RAW_SPAN_SCHEMA


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="spanscope-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("spanscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def raw_spans(spark, rows):
    """Raw span rows from tuples of
    (landscape, span_id, parent, object, entity, func, start, duration, commit).

    ``commit`` None leaves the revision attribute out of the map.
    """
    out = []
    for i, (land, sid, parent, obj, ent, fn, start, dur, commit) in enumerate(rows):
        attrs = {"code.function": fn}
        if commit is not None:
            attrs["vcs.ref.head.revision"] = commit
        out.append(
            (land, f"t{i}", sid, parent, f"{obj}.{fn}", "SPAN_KIND_INTERNAL", "svc", obj, ent, fn,
             start, dur, "STATUS_CODE_UNSET", None, attrs, None)
        )
    return spark.createDataFrame(out, RAW_SPAN_SCHEMA)


# Hand-made spans covering the service's edge cases: roots, orphans, a
# self-loop, commits, a parent in another commit, a span id reused by
# another tenant.
HAND_ROWS = [
    ("L1", "s1", "", "A", "eA1", "main", 100, 90, None),
    ("L1", "s2", "s1", "B", "eB1", "load", 110, 20, None),
    ("L1", "s3", "s1", "B", "eB1", "load", 140, 10, ""),
    ("L1", "s4", "s2", "A", "eA2", "load", 115, 5, None),
    ("L1", "s5", "s1", "A", "eA3", "helper", 160, 7, None),
    ("L1", "s6", "", "D", "eD1", "cron", 190, 60, "c1"),
    ("L1", "s7", "s6", "C", "eC1", "save", 200, 30, None),
    ("L1", "s8", "s1", "C", "eC1", "save", 170, 8, "c1"),
    ("L1", "s9", "gone", "B", "eB1", "load", 320, 4, None),
    ("L1", "s10", "s3", "C", "eC2", "save", 145, 3, None),
    ("L2", "s1", "", "X", "eX1", "main", 100, 50, None),
    ("L2", "gone", "s1", "Y", "eY1", "run", 120, 6, None),
]


@pytest.fixture(scope="session")
def hand_spans(spark):
    from spanscope.sources.spans import normalize_spans

    return normalize_spans(raw_spans(spark, HAND_ROWS)).cache()
