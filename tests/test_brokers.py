"""Tests for broker jobs, using a file stream with the Kafka source schema as a fake broker.

All host names and credentials are dummy values.
"""

import threading
from collections import defaultdict

import pytest

from tests.support import (
    timestamp_at,
    write_input_file,
    make_message,
    make_record,
    rows,
)
from thermopeak.plans.live import broker_receiver_job, live_broker_max_job
from thermopeak.sources.brokers import (
    Broker,
    resolve_queue_broker,
    resolve_topic_broker,
)
from thermopeak.streaming import live
from thermopeak.streaming.clocks import stop_when_published
from thermopeak.streaming.receivers import read_reports, run_result_receiver
from thermopeak.streaming.runner import CATCH_UP
from thermopeak.streaming.topic_max import read_consumed

KAFKA_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)
WINDOW_KEY = bytes.fromhex("74656D700000018CC2306240")
DAY = 86_400


class FakeKafka:
    """Directory-backed fake Kafka that tracks sent records and the servers used for each topic."""

    def __init__(self, spark, root_dir):
        self.spark, self.folder = spark, root_dir
        self.sent, self.servers = [], defaultdict(set)

    def produce(self, topic: str, *records: dict) -> None:
        defaults = {"key": None, "topic": topic, "partition": 0, "headers": None}
        full_records = [
            defaults | {"timestamp": timestamp_at(record["offset"])} | record
            for record in records
        ]
        records_df = self.spark.createDataFrame(full_records, KAFKA_SCHEMA).coalesce(1)
        records_df.write.mode("append").parquet(f"{self.folder}/{topic}")

    def subscribe(self, broker: Broker, spark, topic: str, group=None):
        self.servers[topic].add(broker.servers)
        reader = spark.readStream.schema(KAFKA_SCHEMA).option("maxFilesPerTrigger", 1)
        return reader.parquet(f"{self.folder}/{topic}")

    def send(self, broker: Broker, df) -> None:
        self.sent.extend(df.collect())

    def read(self, broker: Broker, spark, topic: str):
        self.servers[topic].add(broker.servers)
        topic_records = [
            (topic, record.value) for record in self.sent if record.topic == topic
        ]
        return spark.createDataFrame(topic_records, "topic STRING, value BINARY")


@pytest.fixture(autouse=True)
def no_real_brokers(monkeypatch):
    for name in (
        "KAFKA_BOOTSTRAP_SERVERS",
        "KAFKA_SERVICE_HOST",
        "QUEUE_BOOTSTRAP_SERVERS",
    ):
        monkeypatch.delenv(name, raising=False)


@pytest.fixture
def kafka(spark, tmp_path, monkeypatch) -> FakeKafka:
    fake = FakeKafka(spark, tmp_path / "kafka")
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", "topics.invalid:1")
    monkeypatch.setenv("QUEUE_BOOTSTRAP_SERVERS", "queues.invalid:1")
    monkeypatch.setattr(Broker, "subscribe", lambda *args: fake.subscribe(*args))
    monkeypatch.setattr(Broker, "send", lambda *args: fake.send(*args))
    monkeypatch.setattr(Broker, "read", lambda *args: fake.read(*args))
    return fake


def make_offset_records(values_by_offset: dict[int, bytes]) -> list[dict]:
    return [
        {"offset": offset, "value": value} for offset, value in values_by_offset.items()
    ]


def test_resolves_brokers_from_environment():
    service_env = {
        "KAFKA_SERVICE_HOST": "service.invalid",
        "KAFKA_SERVICE_PORT": "9093",
    }
    assert (
        resolve_topic_broker(service_env)
        == resolve_queue_broker(service_env)
        == Broker("service.invalid:9093")
    )
    bootstrap_env = {
        "KAFKA_BOOTSTRAP_SERVERS": "a.invalid:1",
        "QUEUE_BOOTSTRAP_SERVERS": "b.invalid:1",
    }
    assert resolve_topic_broker(service_env | bootstrap_env) == Broker("a.invalid:1")
    assert resolve_queue_broker(service_env | bootstrap_env) == Broker("b.invalid:1")
    assert resolve_topic_broker({}) is resolve_queue_broker({}) is None


def test_client_config_is_per_broker_and_excluded_from_repr(tmp_path):
    config_path = tmp_path / "client.properties"
    config_path.write_text(
        '#\nsecurity.protocol = SASL_SSL\n\nkafka.sasl.jaas.config=M pass="x=y";'
    )
    environment = {
        "KAFKA_BOOTSTRAP_SERVERS": "a.invalid:1",
        "KAFKA_CLIENT_CONFIG": str(config_path),
        "QUEUE_BOOTSTRAP_SERVERS": "b.invalid:1",
    }
    assert resolve_topic_broker(environment).options("readers") == {
        "kafka.bootstrap.servers": "a.invalid:1",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.jaas.config": 'M pass="x=y";',
        "kafka.group.id": "readers",
    }
    assert resolve_queue_broker(environment).options() == {
        "kafka.bootstrap.servers": "b.invalid:1"
    }
    assert "x=y" not in repr(resolve_topic_broker(environment))


def test_plan_reports_file_fallback_when_no_broker_is_configured(spark, tmp_path):
    write_input_file(
        tmp_path,
        "queue_messages",
        [make_message(1, 0, 9), make_message(2, 1, 23), make_message(3, 5, 20)],
    )
    write_input_file(
        tmp_path,
        "topic_records",
        [make_record(0, 0, 30), make_record(1, 1, 31), make_record(2, 2, 29)],
    )
    assert rows(live_broker_max_job(spark, str(tmp_path))) == [
        ("folders", "kafka.max", 3, 31),
        ("folders", "max", 2, 23),
    ]


def test_live_job_raises_when_no_broker_is_configured(spark, tmp_path):
    with pytest.raises(ValueError, match="KAFKA_BOOTSTRAP_SERVERS"):
        live.run_live_topic_max(spark, str(tmp_path))


def test_topic_job_can_publish_window_updates_in_order(spark, tmp_path, kafka):
    for values_by_offset in ({2: b"+23", 0: b"9", 1: b"23"}, {3: b"warm", 4: b"20"}):
        kafka.produce("in", *make_offset_records(values_by_offset))
        options = {"topic": "in", "result_topic": "out", "in_order": True}
        live.run_live_topic_max(
            spark, f"{tmp_path}/checkpoint", pace=CATCH_UP, **options
        )
    expected = [("out", WINDOW_KEY, value) for value in (b"9", b"23", b"+23", b"+23")]
    assert [record[:3] for record in kafka.sent] == expected


@pytest.mark.parametrize("batches", [[range(6)], [[0, 1], [2], [3], [4, 5]]])
def test_late_readings_expire_per_partition(spark, tmp_path, kafka, batches):
    backlog = [
        (0, 0, 30),
        (0, 3 * DAY, 20),
        (0, 1, 99),
        (1, 2, 25),
        (1, 3, 35),
        (1, 3 * DAY, 21),
    ]
    records = [
        {
            "partition": partition,
            "offset": offset,
            "timestamp": timestamp_at(seconds),
            "value": b"%d" % value,
        }
        for offset, (partition, seconds, value) in enumerate(backlog)
    ]
    for batch in batches:
        kafka.produce("in", *(records[index] for index in batch))
    live.run_live_topic_max(spark, f"{tmp_path}/checkpoint", pace=CATCH_UP, topic="in")
    updates = sorted(
        (record.key, int(record.headers[0].value), int(record.value))
        for record in kafka.sent
    )
    assert [update[1:] for update in updates] == [
        (1, 30),
        (2, 30),
        (3, 35),
        (1, 20),
        (2, 21),
    ]


def test_queue_job_publishes_one_maximum_per_window(spark, tmp_path, kafka):
    kafka.produce("in", *make_offset_records({0: b"9", 1: b"+023", 2: b"warm"}))
    checkpoint_dir = f"{tmp_path}/checkpoint"
    job = live.run_live_queue_max(
        spark, checkpoint_dir, address="in", result_address="out"
    )
    stop_when_published(job)
    assert kafka.sent == [("out", b"23")]


def test_plan_runs_both_jobs_and_terminates_under_continuous_input(
    spark, tmp_path, kafka
):
    stop_event = threading.Event()

    def produce_until_stopped() -> None:
        for offset in range(1, 300):
            if stop_event.wait(0.5):
                return
            kafka.produce("temperature", {"offset": offset, "value": b"21"})

    kafka.produce("temperature", {"offset": 0, "value": b"24"})
    kafka.produce("kafka.temperature", *make_offset_records({0: b"30", 1: b"31"}))
    producer_thread = threading.Thread(target=produce_until_stopped)
    producer_thread.start()
    try:
        published_df = live_broker_max_job(spark, str(tmp_path))
        assert producer_thread.is_alive()
    finally:
        stop_event.set()
        producer_thread.join()
    assert rows(published_df.drop("results")) == [
        ("kafka", "kafka.max", 31),
        ("kafka", "max", 24),
    ]
    assert kafka.servers["temperature"] == kafka.servers["max"] == {"queues.invalid:1"}
    assert (
        kafka.servers["kafka.temperature"]
        == kafka.servers["kafka.max"]
        == {"topics.invalid:1"}
    )


def test_update_consumer_orders_by_update_number_header(spark, tmp_path, kafka):
    updates = [
        {
            "offset": offset,
            "key": WINDOW_KEY,
            "value": value,
            "headers": [("update_no", update_no)],
        }
        for offset, (update_no, value) in enumerate(
            [(b"9", b"23"), (b"10", b"24"), (b"8", b"22")]
        )
    ]
    kafka.produce("kafka.max", *updates)
    live.run_live_update_consumer(
        spark, f"{tmp_path}/out", f"{tmp_path}/checkpoint", pace=CATCH_UP
    )
    assert rows(read_consumed(spark, f"{tmp_path}/out"), "updates", "max_text") == [
        (3, "24")
    ]


def test_receiver_consumes_both_brokers_without_duplicates_on_rerun(
    spark, tmp_path, kafka
):
    kafka.produce("max", *make_offset_records({0: b"+023", 1: b"warm"}))
    kafka.produce("kafka.max", {"partition": 3, "offset": 7, "value": b"31"})
    for _ in range(2):
        assert rows(broker_receiver_job(spark, str(tmp_path), f"{tmp_path}/work")) == [
            ("queue", 0, 0, "shown", "Received max = 23 °C"),
            ("queue", 0, 1, "malformed", None),
            ("topic", 3, 7, "shown", "Received max = 31 °C"),
        ]
    assert kafka.servers == {
        "max": {"queues.invalid:1"},
        "kafka.max": {"topics.invalid:1"},
    }


def test_consumer_groups_track_offsets_independently(spark, tmp_path, kafka):
    def consume(group: str) -> list[tuple]:
        paths = (f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        run_result_receiver(
            spark, queue_path, "kafka://other.invalid:1", *paths, group=group
        )
        return rows(read_reports(spark, paths[0], group), "source_id")

    queue_path = write_input_file(tmp_path, "queue_messages", [])
    kafka.produce("kafka.max", {"offset": 0, "value": b"31"})
    assert consume("a") == [(0,)]
    kafka.produce("kafka.max", {"offset": 1, "value": b"32"})
    assert consume("A") == [(0,), (1,)]
    assert rows(read_reports(spark, f"{tmp_path}/out", "a"), "source_id") == [(0,)]
