"""Reading feed tables."""

import pytest

from payrisk.config import MERCHANTS
from payrisk.sources import feeds


@pytest.mark.parametrize("chosen,used", [(None, feeds.MERGE_BYTES), ("32m", "32m")], ids=["default", "own setting"])
def test_shuffled_feeds_are_merged_to_small_portions(spark, tmp_path, chosen, used):
    session = spark.newSession()
    if chosen:
        session.conf.set(feeds.MERGE_KEY, chosen)
    session.createDataFrame([], feeds.feed_schema(MERCHANTS)).write.parquet(f"{tmp_path}/merchant_feed.parquet")
    assert feeds.read_feed(session, str(tmp_path), MERCHANTS).count() == 0
    assert session.conf.get(feeds.MERGE_KEY) == used


@pytest.mark.parametrize("chosen,used", [(None, feeds.SPLIT_BYTES), ("32m", "32m")], ids=["default", "own setting"])
def test_feeds_are_read_in_small_splits(spark, tmp_path, chosen, used):
    session = spark.newSession()
    if chosen:
        session.conf.set(feeds.SPLIT_KEY, chosen)
    session.createDataFrame([], feeds.feed_schema(MERCHANTS)).write.parquet(f"{tmp_path}/merchant_feed.parquet")
    assert feeds.read_feed(session, str(tmp_path), MERCHANTS).count() == 0
    assert session.conf.get(feeds.SPLIT_KEY) == used
