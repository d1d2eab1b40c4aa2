"""Streaming job that updates the conversation store."""

from pyspark.sql import DataFrame

from tillhouse.assistant.conversations import ConversationStore
from tillhouse.streaming.job import StreamJob


def conversation_job(saves: DataFrame, store: ConversationStore) -> StreamJob:
    """Build a job that applies a stream of save events to the store.

    The store resolves conflicting saves, so conversations are not duplicated in streaming state.
    """
    return StreamJob(
        saves, lambda batch_df, batch_id: store.save(batch_df, "saves", batch_id)
    )
