import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts, or from (doc_id, text) pairs."""
    def build(rows, source="s"):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", source, None if t is None else len(t)) for i, t in pairs], COLUMNS)

    return build


@pytest.fixture()
def crowded(documents):
    """A table with columns named like those the operators make for themselves."""
    from pyspark.sql import functions as F

    names = ("row", "version", "at", "kept", "new", "fingerprint", "cell", "_group", "shard", "n_dropped", "variant", "key", "line")
    return lambda rows: documents(rows).withColumns({n: F.lit(f"own {n}") for n in names})
