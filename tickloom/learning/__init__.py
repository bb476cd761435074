"""Models fitted to the tick history using MLlib or plain aggregations."""
