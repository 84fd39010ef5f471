import pytest

from ledgerloom.llm.shards import BLOCK_BYTES_CONF, MAX_DIRECT_SHARDS_CONF
from tests.helpers import settings


@pytest.fixture
def small_blocks(spark):
    """Lower the block size so that even a tiny corpus is split into many blocks, shards and waves."""
    with settings(spark, {BLOCK_BYTES_CONF: "4000"}):
        yield


@pytest.fixture
def relays(spark, small_blocks):
    """Force the relay routing used for very large corpora, even with only a few shards."""
    with settings(spark, {MAX_DIRECT_SHARDS_CONF: "1"}):
        yield
