"""Generate a small synthetic dataset covering the edge cases that the schemas allow.

The data is skewed: one publisher sends a third of the messages, and one timestamp and one
redelivered message each account for hundreds of rows. Timestamps fall on and around every
boundary, and some payloads are deliberately malformed. Each feed is written as several files in
arrival order, with rows shuffled within each file and duplicates across files.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import START_MS, timestamp_at, write_input_file

FILES = 3
GATEWAY = 1

_NUMBER_FORMATS = ["{}", "{}", "{}", "{:+}", "{:04}", "{:040}"]
_EDGE_CASE_PAYLOADS = [
    *(
        b"2147483647",
        b"-2147483648",
        b"2147483648",
        b"-2147483649",
        b"9" * 30,
        b"-0",
        b"+",
        b"",
    ),
    *(
        b" 99",
        b"98\n",
        b"\t97.5\r\n",
        b"-0.5",
        b"-3.000",
        b"96.",
        b".5",
        b"-2147483648.1",
    ),
    *(
        b"2147483647.9",
        b"-1." + b"0" * 50 + b"1",
        b"23\x00",
        b"\xef\xbb\xbf23",
        b"\xff2",
        b"1e2",
    ),
    *("٢٣".encode(), b"23 C", b"+-1", None),
]
_EDGE_CASE_ADDRESSES = [
    *(
        "max",
        "max",
        "max",
        "MAX",
        "Temperature",
        "temperature ",
        "température",
        "yard/temperature",
    ),
    *(
        "",
        "007",
        "7",
        "a=b%2F",
        "..",
        "_hidden",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 300,
    ),
]
_EVENT_GAPS_SECONDS = [1] * 40 + [
    0,
    0,
    0.25,
    1.5,
    1.499999,
    2,
    4.999999,
    5,
    5.000001,
    10.499999,
    10.5,
    30,
    65,
]
_BURST_GAPS_SECONDS = [30.000001, 3_600, 3_600, 21_600, 21_600.000001, 40_000]
_ARRIVAL_DELAYS_SECONDS = [0.2] * 20 + [
    0,
    0.0005,
    -90,
    5,
    60,
    599,
    605,
    3_600,
    5_000,
    86_400,
    91_400,
    170_000,
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 500, UTC),
]
_EDGE_CASE_KEYS = [None, b"", b"\xfe", b"S2", b"s2 "]

# A deep chain, a three-zone cycle with descendants, a self-loop and zones sharing a missing parent.
_ZONE_PARENTS = {
    **{zone: zone - 1 for zone in range(1, 12)},
    **{0: None, 12: 13, 13: 14, 14: 12, 15: 14, 16: 15, 17: 17, 18: 99, 19: 99, 20: 0},
}


def write(folder: Path, seed: int = 0) -> None:
    """Write all input tables into ``folder``."""
    rng = random.Random(seed)
    events = _generate_events(rng)
    records = _generate_records(rng, events)
    _write_ordered_files(
        rng, folder, "queue_messages", _generate_messages(rng, events), (2, 0)
    )
    _write_ordered_files(rng, folder, "topic_records", records, (6, 2, 0))
    _write_ordered_files(
        rng, folder, "remote_updates", _generate_updates(rng), (5, 1, 0)
    )
    write_input_file(folder, "offset_commits", _generate_commits(rng, records))
    write_input_file(
        folder,
        "publishers",
        [_make_publisher(publisher_id) for publisher_id in [*range(1, 25), 40]],
    )
    write_input_file(
        folder,
        "zones",
        [
            (zone, parent, "bay", _zone_limit(zone))
            for zone, parent in _ZONE_PARENTS.items()
        ],
    )
    write_input_file(folder, "inspections", _generate_inspections(rng, events))
    addresses = [
        ("temperature", (True, False, "plain")),
        ("max", None),
        ("", (None, True, None)),
    ]
    write_input_file(folder, "addresses", addresses)


def _zone_limit(zone: int) -> int | None:
    return {3: None, 5: -(2**31), 7: 2**31 - 1}.get(zone, 23)


def _sensor_key(publisher_id: int | None) -> str | None:
    return {None: None, 3: None, 4: "", 5: "s2", 6: "温度"}.get(
        publisher_id, f"s{publisher_id}"
    )


def _make_publisher(publisher_id: int) -> tuple:
    return (
        publisher_id,
        _sensor_key(publisher_id),
        "amqp" if publisher_id % 3 else None,
        publisher_id % 23 or None,
    )


def _generate_events(rng: random.Random) -> list[tuple]:
    """Generate ``(publisher_id, seconds, degrees)`` events in bursts over about three days."""
    events = []
    for publisher_id in [*range(1, 27), None, *[GATEWAY] * 12]:
        seconds = rng.choice([0, 3_590, 20_470, 86_380])
        for _ in range(8):
            is_stuck = rng.random() < 0.15
            baseline = rng.choice([20, 20, 20, 22, 45, -20])
            for _ in range(rng.randrange(19, 28) if is_stuck else rng.randrange(1, 25)):
                noise = 0 if is_stuck else rng.choice([0, 1, 2, 3, 4] * 6 + [14, 40])
                events.append((publisher_id, seconds, baseline + noise))
                seconds += rng.choice(_EVENT_GAPS_SECONDS)
            seconds = events[-1][1] + rng.choice(_BURST_GAPS_SECONDS)
    return events + [(GATEWAY, 90_000, rng.randrange(19, 26)) for _ in range(300)]


def _generate_payload(rng: random.Random, degrees: int) -> bytes | None:
    if rng.random() < 0.06:
        return rng.choice(_EDGE_CASE_PAYLOADS)
    return rng.choice(_NUMBER_FORMATS).format(degrees).encode()


def _generate_messages(rng: random.Random, events: list[tuple]) -> list[tuple]:
    messages = []
    message_ids = rng.sample(range(-99, 10**5), 10**4)
    for message_id, (publisher_id, seconds, degrees) in zip(message_ids, events):
        address = (
            rng.choice(_EDGE_CASE_ADDRESSES) if rng.random() < 0.08 else "temperature"
        )
        body_type = rng.choice(
            ["value"] * 30 + ["data"] * 20 + ["other", "VALUE", None]
        )
        payload = _generate_payload(rng, degrees)
        body_text = (
            "77"
            if body_type == "data"
            else payload and payload.decode(errors="replace")
        )
        body_bytes = payload if body_type == "data" else rng.choice([None, b"88"])
        messages.append(
            (
                message_id,
                address,
                timestamp_at(seconds),
                publisher_id,
                body_type,
                body_text,
                body_bytes,
            )
        )
    return messages


def _generate_records(rng: random.Random, events: list[tuple]) -> list[tuple]:
    records, offsets = [], {}
    for publisher_id, seconds, degrees in sorted(
        events[::2], key=lambda event: event[1] // 7_200
    ):
        topic = rng.choice(
            ["kafka.temperature"] * 20 + ["Kafka.Temperature", "a/b", ""]
        )
        partition = rng.randrange(3)
        step = rng.choice([1] * 50 + [2, 3, 64, 10**6])
        offset = offsets[topic, partition] = offsets.get((topic, partition), -70) + step
        key = _sensor_key(publisher_id)
        key = (
            rng.choice(_EDGE_CASE_KEYS)
            if key is None or rng.random() < 0.05
            else key.encode()
        )
        arrival_time = timestamp_at(
            seconds + rng.choice([0, 0, 0, 0.3, 1, -1, 1.000001, -1.000001])
        )
        event_time = arrival_time - timedelta(
            seconds=rng.choice(_ARRIVAL_DELAYS_SECONDS)
        )
        event_time = (
            rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.02 else event_time
        )
        records.append(
            (
                offset,
                topic,
                partition,
                key,
                _generate_payload(rng, degrees),
                event_time,
                arrival_time,
            )
        )
    return records


def _generate_updates(rng: random.Random) -> list[tuple]:
    aligned_start = START_MS // 5_000_000 * 5_000_000
    window_starts = [
        aligned_start,
        aligned_start + 5_000_000,
        7,
        -5_000_000,
        2**63 - 1,
        -(2**63),
    ]
    names = [b"", b"temp", b"Temp", "é".encode(), b"\xc3"]
    keys = [
        name + start.to_bytes(8, signed=True)
        for name in names
        for start in window_starts
    ]
    updates = []
    for offset in range(400):
        key = rng.choice([*keys, None, b"", b"1234567"])
        value = (
            None if rng.random() < 0.2 else _generate_payload(rng, rng.randrange(30))
        )
        updates.append(
            (
                offset // 2,
                offset % 2,
                key,
                value,
                None,
                timestamp_at(rng.randrange(100)),
            )
        )
    return updates


def _generate_commits(rng: random.Random, records: list[tuple]) -> list[tuple]:
    commits = []
    for commit_id, (offset, topic, partition, *_, arrival_time) in enumerate(
        rng.sample(records, 80)
    ):
        consumer_stopped = arrival_time > timestamp_at(50_000) or partition == 2
        consumer_group = rng.choice(
            ["Max-Service", "board"] if consumer_stopped else ["max-service"]
        )
        committed_offset = rng.choice([offset, offset, offset + 5, None])
        commit_time = arrival_time - timedelta(
            microseconds=rng.choice([0, 0, 1, 10**12])
        )
        partition = rng.choice([partition] * 9 + [9])
        commits.append(
            (commit_id, consumer_group, topic, partition, committed_offset, commit_time)
        )
    return commits


def _generate_inspections(rng: random.Random, events: list[tuple]) -> list[tuple]:
    inspections = []
    for inspection_id, (publisher_id, seconds, _) in enumerate(rng.sample(events, 300)):
        duration = rng.choice([15, 30, 60, 60, 10**7, 0, -60, None])
        end_time = None if duration is None else timestamp_at(seconds + duration)
        verdict = rng.choice(["ok", "ok", "stuck", "drifting", None])
        if seconds < 172_800:
            inspections.append(
                (
                    inspection_id,
                    publisher_id or 77,
                    timestamp_at(seconds),
                    end_time,
                    verdict,
                )
            )
    return inspections


def _write_ordered_files(
    rng: random.Random,
    folder: Path,
    table: str,
    rows: list[tuple],
    sort_indices: tuple[int, ...],
) -> None:
    duplicates = rng.sample(rows, len(rows) // 20) + [rows[len(rows) // 2]] * (
        len(rows) // 10
    )
    sorted_rows = sorted(
        rows + duplicates, key=lambda row: [row[index] for index in sort_indices]
    )
    for file_index in range(FILES):
        start, end = (
            len(sorted_rows) * boundary // FILES
            for boundary in (file_index, file_index + 1)
        )
        previous_rows = sorted_rows[:start]
        file_rows = (
            sorted_rows[start:end]
            + previous_rows[-2:]
            + rng.sample(previous_rows, start // 50)
        )
        rng.shuffle(file_rows)
        write_input_file(folder, table, file_rows)
