import os
import random

import pytest
from tokenizers import Tokenizer

from millpond.llm.encoding import DEFAULT_TOKENIZER, Encoder


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def many_tasks(set_conf):
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs still span multiple tasks."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder(spark)


@pytest.fixture(scope="session")
def encode_whole():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
