"""Tests for the loader's single-pass validation of both topics in a batch."""

import pytest

from roostcast.operators import validation
from roostcast.operators.messages import filter_by_topic
from roostcast.schemas import MESSAGE_SCHEMA, TOPICS
from roostcast.sources.inputs import read_table
from roostcast.streaming.consumers import account
from roostcast.streaming.loader import ROUTES
from tests.compare import assert_same_rows
from tests.tables import (
    make_dataframe,
    make_raw_message,
    make_reading,
    make_window_update,
    make_update_message,
)


@pytest.mark.parametrize("topic", TOPICS)
def test_single_pass_matches_per_topic_validation_on_malformed_messages(
    spark, awkward_dir, topic
):
    # The empty and misrouted payloads are synthetic test data.
    malformed = [
        make_raw_message(0, b"", topic=topic),
        make_raw_message(1, make_window_update()),
        make_update_message(1, make_reading()),
    ]
    malformed += [{}, {"topic": topic}]
    messages_df = read_table(spark, awkward_dir, "topic_messages").unionByName(
        make_dataframe(spark, MESSAGE_SCHEMA, malformed * 2)
    )
    _, validate, columns = ROUTES[topic]
    single_pass_df = filter_by_topic(validation.check_both_topics(messages_df), topic)
    assert_same_rows(
        validation.project_for_caching(single_pass_df, *columns),
        validation.project_for_caching(validate(messages_df), *columns),
    )
