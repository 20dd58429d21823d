"""Dashboard series and leaderboards for one ``as_of``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import leaderboards as lb
from chatpulse.operators import rollups as ro
from chatpulse.operators import series as se
from chatpulse.functions.time import US_PER_DAY, US_PER_HOUR
from chatpulse.plans.chat import facts
from chatpulse.plans.rollups import popular

DEFAULT_SERIES_AS_OF = "2025-03-05 21:07:30"
DEFAULT_WEEK_AS_OF = "2025-03-09 12:00:00"
DEFAULT_BOARD_AS_OF = "2025-03-05 22:10:00"


def _last(df, as_of, unit_us: int, n: int):
    """Only the rows of the ``n`` buckets ending with ``as_of``'s (pushed to the scan)."""
    first, end = se.series_range(as_of, unit_us, n)
    return ro.time_range_filter(df, first, end)


def _previous_hour(df, as_of):
    bounds = ro.slice_values("hour", as_of)
    return ro.time_range_filter(df, bounds["start_us"], bounds["end_us"])


def chat_minute_series(spark: SparkSession, root: str, as_of=DEFAULT_SERIES_AS_OF) -> DataFrame:
    """Chat messages over all channels for each of the last 60 minutes (-1 when empty)."""
    return se.chat_minute_series(facts(spark, root, []), as_of)


def viewer_minute_series(spark, root, as_of=DEFAULT_SERIES_AS_OF):
    """Summed popular-snapshot viewers for each of the last 60 minutes (-1 when empty)."""
    return se.viewer_minute_series(popular(spark, root), as_of)


def chat_hour_series(spark, root, as_of=DEFAULT_SERIES_AS_OF):
    """Chat messages over all channels for each of the last 24 hours (-1 when empty)."""
    rows = _last(facts(spark, root, ["dt", "hours", "channel"]), as_of, US_PER_HOUR, 24)
    return se.hour_series(ro.chat_counts(rows, "hour", "channel"), as_of)


def viewer_hour_series(spark, root, as_of=DEFAULT_SERIES_AS_OF):
    """Sum over channels of hourly floored mean viewers for the last 24 hours."""
    rows = _last(popular(spark, root), as_of, US_PER_HOUR, 24)
    return se.hour_series(ro.viewer_means(rows, "hour"), as_of)


def chat_weekday_series(spark, root, as_of=DEFAULT_WEEK_AS_OF):
    """Chat messages per day for the last seven days, Monday to Sunday."""
    rows = _last(facts(spark, root, ["dt", "channel"]), as_of, US_PER_DAY, 7)
    return se.weekday_series(ro.chat_counts(rows, "day", "channel"), as_of)


def viewer_weekday_series(spark, root, as_of=DEFAULT_WEEK_AS_OF):
    """Sum over channels of daily floored mean viewers for the last seven days."""
    rows = _last(popular(spark, root), as_of, US_PER_DAY, 7)
    return se.weekday_series(ro.viewer_means(rows, "day"), as_of)


def top_popular_channels(spark, root, as_of=DEFAULT_BOARD_AS_OF, n: int = 10):
    """Channels with the highest mean viewers in the previous hour."""
    rows = _previous_hour(popular(spark, root), as_of)
    return lb.previous_hour_top(ro.viewer_means(rows, "hour"), as_of, "channel", n)


def top_engaged_channels(spark, root, as_of=DEFAULT_BOARD_AS_OF, n: int = 10):
    """Channels with the most chat messages in the previous hour, without '#'."""
    rows = _previous_hour(facts(spark, root, ["dt", "hours", "channel"]), as_of)
    return lb.previous_hour_top(ro.chat_counts(rows, "hour", "channel"), as_of, "channel", n,
                                strip_hash=True)


def top_engaged_users(spark, root, as_of=DEFAULT_BOARD_AS_OF, n: int = 10):
    """Users with the most chat messages in the previous hour."""
    rows = _previous_hour(facts(spark, root, ["dt", "hours", "username"]), as_of)
    return lb.previous_hour_top(ro.chat_counts(rows, "hour", "username"), as_of, "username", n)


def hourly_channel_leaderboard(spark, root, n: int = 10):
    """Top channels by chat messages for every hour of the history."""
    return lb.hourly_top(ro.chat_counts(facts(spark, root, ["dt", "hours", "channel"]), "hour",
                                        "channel"), "channel", n,
                         strip_hash=True)


def hourly_user_leaderboard(spark, root, n: int = 10):
    """Top chatters by messages for every hour of the history."""
    return lb.hourly_top(ro.chat_counts(facts(spark, root, ["dt", "hours", "username"]), "hour",
                                        "username"), "username", n)


def hourly_popular_leaderboard(spark, root, n: int = 10):
    """Top channels by floored mean viewers for every hour of the history."""
    return lb.hourly_top(ro.viewer_means(popular(spark, root), "hour"), "channel", n)
