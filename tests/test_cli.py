from milpa.__main__ import main
from tests.conftest import data_root


def test_job_written_as_parquet(spark, scratch_dir):
    main(["transactions.sales_by_region", data_root("sf0.01"), "--out", f"{scratch_dir}/regions"])
    out = spark.read.parquet(f"{scratch_dir}/regions")
    assert out.count() == 5 and out.columns[0] == "region"


def test_unknown_job_is_rejected():
    import pytest

    with pytest.raises(SystemExit):
        main(["transactions.no_such_job", "/nowhere"])
    with pytest.raises(SystemExit):
        main(["storage.sales_by_region", "/nowhere"])
