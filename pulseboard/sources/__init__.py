"""Readers of the logs and sinks for the tables the jobs maintain."""

from pulseboard.sources.tables import (
    read_experiments, read_feed_actions, read_feed_dumps, read_message_actions,
)

__all__ = ["read_experiments", "read_feed_actions", "read_feed_dumps", "read_message_actions"]
