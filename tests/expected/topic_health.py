from collections import Counter
from datetime import timedelta

from tests.support.avro import EPOCH

QUARTER_HOUR = timedelta(minutes=15)


def stream_dead_letter_rate(tables):
    message_counts = Counter()
    error_counts = Counter()
    for message in tables.hit_messages():
        for window_offset in range(4):
            window_start = (
                EPOCH
                + ((message["msg_time"] - EPOCH) // QUARTER_HOUR - window_offset)
                * QUARTER_HOUR
            )
            message_counts[window_start] += 1
            error_counts[window_start] += bool(message["reason"])
    return [
        (ts, n, error_counts[ts], error_counts[ts] / n, error_counts[ts] * 10 > n)
        for ts, n in message_counts.items()
    ]
