"""Jobs leave their result as a stored table."""

from payrisk.plans import batch, star
from payrisk.storage import publishes


def test_a_result_is_stored_and_read_back(spark, data_dir):
    for job in (batch.quarantine_merchants, star.dim_channel):
        stored, computed = job(spark, f"{data_dir}/sf0.001"), job.__wrapped__(spark, f"{data_dir}/sf0.001")
        assert stored.columns == computed.columns and stored.count() == computed.count() > 0
        assert all(f"/{job.__name__}/" in path for path in stored.inputFiles())


def test_runs_do_not_disturb_each_other_and_may_be_empty(spark):
    @publishes
    def numbers(spark, n):
        return spark.range(n)

    first, empty = numbers(spark, 3), numbers(spark, 0)
    assert (first.count(), empty.count(), empty.columns) == (3, 0, ["id"])
