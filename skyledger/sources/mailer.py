"""Email delivery from the executors, either to an SMTP server or to a table for dry runs."""

import smtplib
import ssl
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from email.message import EmailMessage
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from skyledger.runtime import checkpoint
from skyledger.schemas import STRING, build_struct
from skyledger.sources.stores import AppendTable

MAIL_SCHEMA = build_struct(
    message_id=STRING, recipient=STRING, subject=STRING, html=STRING
)


class Mailer(Protocol):
    """Interface for sending a DataFrame of messages."""

    def send(self, messages_df: DataFrame) -> DataFrame:
        """Try to send each outbox row once and return its `message_id` and `error` (null if accepted)."""


class TableMailer:
    """Dry-run mailer that writes messages to a Parquet table instead of sending them.

    `refusals` is a SQL expression over an outbox row that gives the number of times the message is
    rejected before it is accepted. Use it to simulate retries.
    """

    def __init__(self, spark: SparkSession, path: str, refusals: str = "0"):
        self._log = AppendTable(
            spark,
            path,
            build_struct(MAIL_SCHEMA, error=STRING),
            ["message_id"],
            rebalance=False,
        )
        self._refusals = refusals

    def send(self, messages_df: DataFrame) -> DataFrame:
        """Log a delivery attempt for each message and return its `message_id` and `error`."""
        attempt_counts_df = (
            self._log.read().groupBy("message_id").agg(count("*").alias("offers"))
        )
        error = expr(f"IF(coalesce(offers, 0) < ({self._refusals}), 'refused', NULL)")
        results_df = checkpoint(
            messages_df.join(attempt_counts_df, "message_id", "left").withColumn(
                "error", error
            )
        )
        self._log.append(results_df)
        return results_df.select("message_id", "error")

    def accepted(self) -> DataFrame:
        """Return the accepted messages, dropping exact duplicates as a receiving server would."""
        return (
            self._log.read().where("error IS NULL").select(MAIL_SCHEMA.names).distinct()
        )


@dataclass(frozen=True)
class SmtpMailer:
    """Mailer for an SMTP server at `host:port`, using STARTTLS and at most `connections` connections."""

    server: str
    sender: str
    login: tuple[str, str] | None = field(default=None, repr=False)
    connections: int = 8
    timeout_seconds: float = 60
    client: Callable[..., smtplib.SMTP] = smtplib.SMTP

    def send(self, messages_df: DataFrame) -> DataFrame:
        """Send each message and return its `message_id` and `error` (null if the server accepted it).

        Every evaluation resends the messages, so write the result before using it. Task retries also
        resend, but with the same Message-ID, which receivers can use to deduplicate.
        The helpers are nested so they are pickled by value and executors do not need this package.
        """
        host, _, port = self.server.rpartition(":")
        client, login, timeout, port = (
            self.client,
            self.login,
            self.timeout_seconds,
            int(port),
        )
        sender = self.sender

        def build_message(row) -> EmailMessage:
            message = EmailMessage()
            message["From"], message["To"], message["Subject"] = (
                sender,
                row.recipient,
                row.subject,
            )
            message["Message-ID"] = (
                f"<{row.message_id}@{message['From'].addresses[0].domain}>"
            )
            message.set_content(row.html, subtype="html")
            return message

        def send_until_failure(rows: list, errors: list[str | None]) -> None:
            """Resume from the first row without a result. Connection setup or login errors fail the job."""
            with closing(client(host, port, timeout=timeout)) as connection:
                connection.starttls(context=ssl.create_default_context())
                if login:
                    connection.login(*login)
                try:
                    for row in rows[len(errors) :]:
                        connection.send_message(
                            build_message(row), to_addrs=[row.recipient]
                        )
                        errors.append(None)
                except (OSError, ValueError) as error:
                    errors.append(f"{type(error).__name__}: {error}")

        def send_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows, errors = list(batch.itertuples()), []
                while len(errors) < len(rows):
                    send_until_failure(rows, errors)
                yield pd.DataFrame({"message_id": batch["message_id"], "error": errors})

        return (
            messages_df.select(MAIL_SCHEMA.names)
            .repartition(self.connections, "message_id")
            .mapInPandas(send_batches, build_struct(message_id=STRING, error=STRING))
        )
