"""Tests for outbox delivery using an offline fake SMTP client. Addresses and credentials are dummy values."""

import email.policy
import smtplib
from pathlib import Path

from skyledger.plans import digests
from skyledger.sources.mailer import SmtpMailer
from skyledger.sources.warehouse import Warehouse
from tests.builders import make_forecast, make_location, write_tables
from tests.comparing import collect_sorted_rows


def make_file_backed_mailer(mail_dir: Path, rejected_address: str) -> SmtpMailer:
    """Create a mailer that writes each accepted message to a new file and rejects one address."""

    class FakeSmtpClient:
        def __init__(self, host, port, timeout):
            assert (host, port) == ("mail.example", 587)
            self.steps = []

        def starttls(self, context):
            self.steps.append("tls")

        def login(self, user, password):
            self.steps.append((user, password))

        def send_message(self, message, to_addrs):
            assert self.steps == ["tls", ("digests", "not-a-real-password")]
            if to_addrs == [rejected_address]:
                raise smtplib.SMTPRecipientsRefused(
                    {rejected_address: (450, b"try later")}
                )
            (mail_dir / f"{len(list(mail_dir.iterdir()))}.eml").write_bytes(
                bytes(message)
            )

        def close(self):
            self.steps.clear()

    credentials = ("digests", "not-a-real-password")
    return SmtpMailer(
        "mail.example:587",
        "Digests <sky@mail.example>",
        credentials,
        connections=1,
        client=FakeSmtpClient,
    )


def test_each_message_is_sent_once_and_failures_do_not_block_others(
    spark, tmp_path, out_dir
):
    addresses = [
        "a@mail.example",
        "b@mail.example",
        "c@mail.example\nBcc: x@mail.example",
        "d@mail.example",
    ]
    subscriptions = [
        {"user_id": user_id, "location_id": 1, "is_activated": 1}
        for user_id in range(4)
    ]
    tables = {
        "locations": [make_location()],
        "user_detail": [
            {"user_id": user_id, "email": address}
            for user_id, address in enumerate(addresses)
        ],
        "forecast_history": [make_forecast()],
    }
    initial_dir = write_tables(
        tmp_path / "first", user_location=subscriptions, **tables
    )
    post_cancellation_dir = write_tables(
        tmp_path / "later", user_location=subscriptions[:3], **tables
    )
    [expected_html] = {
        html
        for (html,) in collect_sorted_rows(
            digests.build_outbox(spark, initial_dir, out_dir=out_dir), "html"
        )
    }
    mail_dir = tmp_path / "server"
    mail_dir.mkdir()

    def send(rejected_address: str, **options) -> list[tuple]:
        options |= {
            "mailer": make_file_backed_mailer(mail_dir, rejected_address),
            "pause_seconds": 0,
            "out_dir": out_dir,
        }
        return collect_sorted_rows(
            digests.send_outbox(spark, post_cancellation_dir, **options),
            "user_id",
            "outcome",
            "attempts",
        )

    assert send("b@mail.example", retries=0)[:3] == [
        (0, "sent", 1),
        (1, "failed", 1),
        (2, "failed", 1),
    ]
    assert (
        send("")
        == send("")
        == [(0, "sent", 1), (1, "sent", 2), (2, "failed", 3), (3, "cancelled", 0)]
    )
    receipts = Warehouse(spark, out_dir).receipts.read()
    errors = [
        error and error.partition(":")[0]
        for (error,) in collect_sorted_rows(receipts, "error")
    ]
    assert errors == ["SMTPRecipientsRefused", *["ValueError"] * 3, None, None]

    messages = [
        email.message_from_bytes(path.read_bytes(), policy=email.policy.default)
        for path in mail_dir.iterdir()
    ]
    assert sorted(message["To"] for message in messages) == addresses[:2]
    assert {
        (message["Subject"], message.get_content().strip()) for message in messages
    } == {("Weather forecast for today", expected_html)}
