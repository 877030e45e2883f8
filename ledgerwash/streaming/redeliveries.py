"""Message deduplication for at-least-once streams."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_messages(messages_df: DataFrame, key: str = "message_id") -> DataFrame:
    """Deduplicate messages by ``key``, regardless of how late the duplicates arrive.

    Only the keys are kept in state. On a stream, ``dropDuplicates`` shuffles every duplicate, so a
    repeatedly redelivered message would become a hot key and overload one task. Each Arrow batch is
    therefore deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_keys = batch[key].dictionary_encode(null_encoding="encode").indices
            yield batch.take(np.unique(encoded_keys.to_numpy(), return_index=True)[1])

    return messages_df.mapInArrow(
        deduplicate_batches, messages_df.schema
    ).dropDuplicates([key])
