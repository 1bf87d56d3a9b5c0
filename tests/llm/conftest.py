from collections.abc import Callable

import pyarrow.parquet as pq
import pytest

from tripflow.llm.corpus_counts import BLOCK_BYTES, FAN_OUT
from tripflow.llm.datasets import load_default_vocabulary
from tripflow.llm.pieces import Vocabulary


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use fewer shuffle partitions, since per-partition Python worker overhead dominates on small inputs."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def many_parts(configure: Callable[[str, object], None], cluster_methods: None) -> None:
    """Simulate large inputs by forcing many blocks, batches and levels, with broadcast joins disabled."""
    configure(BLOCK_BYTES.key, 2000)
    configure(FAN_OUT.key, 4)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_default_vocabulary()


@pytest.fixture(scope="session")
def sample_documents(sample_dir: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
