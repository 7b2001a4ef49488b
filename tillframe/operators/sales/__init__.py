"""Transaction analytics: summaries, windows, user activity, late-arriving data and uploads."""
