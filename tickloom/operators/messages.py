"""Serialize and deserialize monitoring results as keyed JSON messages."""

import re

from pyspark.sql import DataFrame

from tickloom.functions.expressions import named_columns
from tickloom.operators.alerts import alert_text
from tickloom.operators.changes import CHANGE_COLUMNS, METRICS
from tickloom.schema import SERIES_KEY

MAIN_TOPIC = "tickers_agg"

# The message key is the "|"-delimited series key; consumers expect "None" for a null market.
_KEY = "concat_ws('|', base, target, coalesce(market_name, 'None'))"
_JSON_OPTIONS = """map('ignoreNullFields', 'false', 'timeZone', 'UTC',
    'timestampFormat', 'yyyy-MM-dd\\'T\\'HH:mm:ss.SSSSSSXXX')"""
_NULL_SCHEDULED_AT = "timestamp(NULL) AS scheduled_at"
VALUE_SCHEMA = ", ".join(
    [
        *(f"{c} {'string' if c in SERIES_KEY else 'double'}" for c in CHANGE_COLUMNS),
        "as_of timestamp",
    ]
)


def anomaly_topics(topic: str = MAIN_TOPIC) -> dict[str, str]:
    """Map each metric to the anomaly topic that its alerts are copied to."""
    if not re.fullmatch(r"[A-Za-z0-9._-]{1,200}", topic):
        raise ValueError(
            f"a topic name holds letters, digits, '.', '_' and '-': {topic!r}"
        )
    return {metric: f"{topic}_{metric}_anomalies" for metric in METRICS}


def encode_messages(
    changes: DataFrame, topic: str = MAIN_TOPIC, dated: bool = False
) -> DataFrame:
    """Encode each monitoring row as a message on ``topic``, plus a copy per alerting metric.

    The value is a JSON object with the series key and its four numeric fields, including nulls.
    If ``dated`` is true, it also includes ``as_of``. Each copy has its alert in ``alert_text``.
    """
    fields = ", ".join((*CHANGE_COLUMNS, "as_of") if dated else CHANGE_COLUMNS)
    anomaly_topic_exprs = (
        f"if({m}_alert, '{name}', NULL)" for m, name in anomaly_topics(topic).items()
    )
    alert_text_cases = (
        f"WHEN '{name}' THEN {alert_text(repr(m))}"
        for m, name in anomaly_topics(topic).items()
    )
    return (
        changes.selectExpr(
            f"binary({_KEY}) AS key",
            f"binary(to_json(struct({fields}), {_JSON_OPTIONS})) AS value",
            "as_of",
            "scheduled_at" if "scheduled_at" in changes.columns else _NULL_SCHEDULED_AT,
            "base",
            f"array('{topic}', {', '.join(anomaly_topic_exprs)}) AS topics",
        )
        .selectExpr("explode_outer(topics) AS topic", "*")
        .filter("topic IS NOT NULL")
        .selectExpr(
            "* EXCEPT (base, topics)",
            f"CASE topic {' '.join(alert_text_cases)} END AS alert_text",
        )
    )


def decode_messages(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode messages into a string key and value, the parsed fields and an ``as_of`` timestamp."""
    as_of_expr = (
        "coalesce(fields.as_of, as_of)"
        if "as_of" in messages.columns
        else "fields.as_of"
    )
    return messages.selectExpr(
        "*", f"from_json(string(value), '{VALUE_SCHEMA}') AS fields"
    ).selectExpr(
        "topic",
        "string(key) AS message_key",
        "string(value) AS message_value",
        *(f"fields.{name}" for name in CHANGE_COLUMNS),
        f"{as_of_expr} AS as_of",
        *passthrough_cols,
    )


def format_alert_lines(messages: DataFrame, topic: str = MAIN_TOPIC) -> DataFrame:
    """Extract the alerts from ``messages`` with their metric, percent change and alert text."""
    topics = anomaly_topics(topic)
    metric_cases = " ".join(f"WHEN '{name}' THEN '{m}'" for m, name in topics.items())
    alerts = decode_messages(
        messages.filter("alert_text IS NOT NULL"), "scheduled_at", "alert_text"
    )
    return alerts.selectExpr(
        "scheduled_at",
        "as_of",
        *SERIES_KEY,
        f"CASE topic {metric_cases} END AS metric",
        f"{_alerting_change(topics)} AS percent_change",
        "alert_text",
    )


def latest_alerts(messages: DataFrame, topic: str = MAIN_TOPIC) -> DataFrame:
    """Return the alert count and latest alert per anomaly topic and series.

    Redelivered messages are deduplicated. The series is read from the message value, because the
    key is ambiguous when a name contains ``|``.
    """
    topics = anomaly_topics(topic)
    group_keys = ("topic", *SERIES_KEY, "message_key")
    return (
        decode_messages(
            messages.filter(f"topic IN ({', '.join(map(repr, topics.values()))})")
        )
        .groupBy(*group_keys, "as_of")
        .agg(*named_columns(change=f"max({_alerting_change(topics)})"))
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                n_alerts="count(*)",
                last_as_of="max(as_of)",
                last_change="max_by(change, as_of)",
            )
        )
    )


def _alerting_change(topics: dict[str, str]) -> str:
    """Build SQL that selects the percent change matching a decoded message's anomaly topic."""
    cases = " ".join(
        f"WHEN '{topics[m]}' THEN percent_change_{c}" for m, c in METRICS.items()
    )
    return f"CASE topic {cases} END"
