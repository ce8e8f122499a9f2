import pytest

from tripflow.session import setting
from tripflow.sizing import SMALL_READ_BYTES, small_reads

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(
    ("usual", "expected"),
    [
        ("134217728b", SMALL_READ_BYTES),
        ("1GB", SMALL_READ_BYTES),
        ("1m", 2**20),
        ("500", 500),
    ],
)
def test_small_reads_caps_max_partition_bytes_and_restores_it_on_error(
    spark, usual, expected
):
    with setting(spark, MAX_PARTITION_BYTES_KEY, usual):
        with pytest.raises(OSError), small_reads(spark):
            assert int(spark.conf.get(MAX_PARTITION_BYTES_KEY)) == expected
            raise OSError
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == usual
