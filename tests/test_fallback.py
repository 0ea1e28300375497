"""The cached copy of a source follows the source."""

from __future__ import annotations

import pytest

from churnwise.sources.fallback import read_first_available


def test_changed_source_is_read_anew(spark, tmp_path):
    absent, source, cache = (str(tmp_path / name) for name in ("absent", "source", "cache"))
    with pytest.raises(FileNotFoundError):
        read_first_available(spark, [absent], cache)
    spark.range(3).write.parquet(source)
    for _ in range(2):
        table, path = read_first_available(spark, [absent, source], cache)
        assert (table.count(), path) == (3, source) and "cache" in table.inputFiles()[0]
    spark.range(4).write.mode("append").parquet(source)
    assert read_first_available(spark, [absent, source], cache)[0].count() == 7
