"""Late mail reprocesses only the affected range of a sender's history. All mail is synthetic."""

import pytest

from lurewatch.sources.tables import Table
from lurewatch.streaming.senders import HighRiskAlerts, SenderBursts
from tests.support import PHISHING_TEXT, at, by_key, create_df, mail

HOUR, DAY = 3600, 86400


@pytest.fixture
def state_reads(monkeypatch) -> list[int]:
    """Record the row count of each filtered `Table.read` call during a test."""
    row_counts, original_read = [], Table.read

    def spy_read(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        if "where" in kwargs:
            row_counts.append(df.count())
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    return row_counts


def reference_alerts(event_times: list[int]) -> dict[int, int]:
    """Map each expected alert's event time to the number of mails it suppresses."""
    alerts, last_alert_time = {}, -HOUR
    for event_time in sorted(event_times):
        last_alert_time = (
            last_alert_time if event_time < last_alert_time + HOUR else event_time
        )
        alerts[last_alert_time] = alerts.get(last_alert_time, -1) + 1
    return alerts


def test_late_mail_recomputes_only_affected_alerts(spark, tmp_path, state_reads):
    long_session_times = [HOUR + 2400 * n for n in range(30)]
    history_times = long_session_times + [
        day * DAY + n for day in range(2, 200) for n in (0, 10)
    ]
    late_times = [1200, 50 * DAY + 5, 90 * DAY - 5, 200 * DAY]
    batches = [
        create_df(spark, "mails", [mail(t, PHISHING_TEXT, t) for t in times])
        for times in (history_times, late_times)
    ]
    alerts = by_key(
        HighRiskAlerts(spark, str(tmp_path)).apply_batches(batches), "mail_id"
    )
    assert {
        time: row["suppressed"] for time, row in alerts.items()
    } == reference_alerts(history_times + late_times)
    assert max(state_reads) < 60


def test_late_mail_reads_only_nearby_bursts(spark, tmp_path, state_reads):
    long_burst = [mail(t, seconds=t, mailbox_id=t) for t in range(0, 5 * HOUR, 600)]
    daily_bursts = [
        mail(t, seconds=t)
        for day in range(1, 200)
        for t in range(day * DAY, day * DAY + 3)
    ]
    unaffected_burst = [mail(t, seconds=t) for t in range(DAY + 1800, DAY + 1803)]
    mailbox_by_time = {5: 4 * HOUR, DAY + 5: 2, 199 * DAY - 5: 1}
    late_mails = [
        mail(t, seconds=t, mailbox_id=mailbox) for t, mailbox in mailbox_by_time.items()
    ]
    batches = [
        create_df(spark, "mails", rows)
        for rows in (long_burst + daily_bursts + unaffected_burst, late_mails)
    ]
    bursts = by_key(
        SenderBursts(spark, str(tmp_path)).apply_batches(batches), "burst_start"
    )
    expected = {
        at(start): (3, 1) for start in (DAY + 1800, *range(DAY, 199 * DAY, DAY))
    }
    expected |= {at(0): (31, 30), at(DAY): (4, 2), at(199 * DAY - 5): (4, 1)}
    assert {
        t: (row["mail_count"], row["mailbox_count"]) for t, row in bursts.items()
    } == expected
    assert max(state_reads) < 40
