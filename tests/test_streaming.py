"""Streaming jobs: same answers as batch, restarts, replays and file sources."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from logtally.operators import archive as AR
from logtally.operators import metrics as M
from logtally.operators.parsing import parse_access_lines, parse_geo_events
from logtally.session import prepare_session
from logtally.sources.log_folder import distinct_lines, read_log_folder, stream_log_folder
from logtally.sources.topic import GEO_TOPIC, TOPIC_RECORD_SCHEMA, record_value, stream_topic
from logtally.streaming import jobs as J
from logtally.streaming.state_table import compact, create_table, latest_snapshot, read_current, write_changes
from rows import access_line, topic_records

IPS = ["10.0.0.1", "10.0.0.2", "198.51.100.77", "198.51.100.77", "Value", " ", "2001:db8::1"]


def access_batch(spark, b):
    values = [access_line(ip, f"0{b + 1}/Nov/2026:10:00:{i:02d}") for i, ip in enumerate(IPS)]
    values.append("10.0.0.9 - -")  # no timestamp
    return topic_records(spark, values, partition=b % 2, start_offset=100 * b, seconds=[60 * b + i for i in range(len(values))])


def geo_batch(spark, b):
    docs = [
        '{"rounded_timestamp":"2026-11-0%d 10:00","geoip":{"country_name":"India"}}' % (b + 1),
        '{"rounded_timestamp":"2026-11-01 10:00","geoip":{}}',
        '{"rounded_timestamp":"2026-11-01 10:00","geoip":"x"}',
        "[1]",
    ]
    return topic_records(spark, docs, topic=GEO_TOPIC, start_offset=10 * b, key=None)


def stage(df, folder, name):
    df.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.05)  # rising modification times order the files


def forget_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run_jobs(spark, topic_dir, geo_dir, visits, latest, country):
    def source(path, topic):
        return stream_topic(spark, path, [topic], fmt="parquet", starting="earliest",
                            options={"maxFilesPerTrigger": "1"})

    access = J.access_lines(source(topic_dir, "Kafka-Testing"))
    geo = J.geo_events(source(geo_dir, GEO_TOPIC))
    now = J.available_now()
    J.finish(
        J.start_visits_by_ip(access, visits, trigger=now)
        + J.start_last_seen_by_ip(access, latest, trigger=now)
        + J.start_visits_by_country(geo, country, trigger=now)
    )


def table(df, keys):
    return {tuple(r[k] for k in keys): tuple(r[c] for c in df.columns if c not in keys) for r in df.collect()}


def test_stream_restart_and_replay_equal_batch(spark, scratch, monkeypatch):
    monkeypatch.setattr(J, "COMPACT_EVERY", 1)  # snapshot after every batch, replay included
    prepare_session(spark)
    J.use_state_store(spark)
    topic_dir, geo_dir = f"{scratch}/topic", f"{scratch}/geo"
    visits, latest, country = (J.JobFolders(f"{scratch}/{n}") for n in ("visits", "latest", "country"))
    for b in range(3):
        stage(access_batch(spark, b), topic_dir, "a")
        stage(geo_batch(spark, b), geo_dir, "g")
        run_jobs(spark, topic_dir, geo_dir, visits, latest, country)
    for jf, names in (
        (visits, ("totals", "quarantine")), (latest, ("latest", "archive")), (country, ("totals", "quarantine")),
    ):
        for q in names:
            forget_last_commit(jf.checkpoint(q))
    run_jobs(spark, topic_dir, geo_dir, visits, latest, country)

    all_access = parse_access_lines(record_value(spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(topic_dir)))
    all_geo = parse_geo_events(
        record_value(spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(geo_dir)).withColumnRenamed("seq", "offset")
    )
    assert table(read_current(spark, visits.table, ["ip"]), ["ip"]) == table(M.visits_by_ip(all_access), ["ip"])
    assert table(read_current(spark, latest.table, ["ip"]), ["ip"]) == table(M.last_seen_by_ip(all_access), ["ip"])
    want = table(M.visits_by_country(all_geo), ["bucket", "country"])
    assert table(read_current(spark, country.table, ["bucket", "country"]), ["bucket", "country"]) == want
    assert want[("2026-11-01 10:00", "ALIEN")] == (3,)

    assert latest_snapshot(spark, visits.table) == 2
    # The archive holds each usable line once, although the last batch ran twice.
    archive = AR.read_archive(spark, latest.archive, "batch_id")
    assert sorted(r.value for r in archive.collect()) == sorted(r.value for r in AR.archive_lines(all_access).collect())
    quarantine = spark.read.parquet(visits.quarantine)
    assert quarantine.count() == all_access.filter(F.col("reason_count").isNotNull()).count()


def test_archive_rewrite_replaces_batch(spark, scratch):
    odd = ["a\nb,t", "a\r\nb,t\r", "\\n,t", "\\\n\\\\n,\\", "\n", "\\"]
    rows = [(1, "a,t"), (1, "a,t"), (2, "b,u"), *((2, v) for v in odd)]
    df = spark.createDataFrame(rows, "batch_id bigint, value string")
    root = f"{scratch}/archive"
    AR.write_archive(df, root, "batch_id")
    AR.write_archive(df.filter("batch_id = 1"), root, "batch_id")
    got = sorted(tuple(r) for r in AR.read_archive(spark, root, "batch_id").collect())
    assert got == sorted(rows)


def test_archive_of_many_small_batches(spark, scratch):
    rows = [(n // 2, f"10.0.0.{n % 7},t{n}\n") for n in range(1000)] + [(77, "large,t")] * (AR.HELD_LINES + 5) + [(None, "none,t")]
    df = spark.createDataFrame(rows, "batch_id bigint, value string")
    root = f"{scratch}/many archives"
    AR.write_archive(df, root, "batch_id")
    # Spark's writer leaves a checksum file beside each of its own; most batches must not go through it.
    names = [name for _, _, files in os.walk(root) for name in files]
    assert sum(name.endswith(".txt.crc") for name in names) < 50
    order = lambda found: sorted((tuple(r) for r in found), key=lambda r: (r[0] is None, r))
    assert order(AR.read_batches(df, root, "batch_id").collect()) == order(rows)
    # Batches that exist are replaced, new ones are added, the others stay.
    again = [(n, "new,t") for n in range(400, 600)]
    AR.write_archive(spark.createDataFrame(again, df.schema), root, "batch_id")
    expected = order([r for r in rows if r[0] is None or r[0] < 400] + again)
    both = df.select("batch_id").unionByName(spark.range(400, 600).toDF("batch_id"))
    assert order(AR.read_batches(both, root, "batch_id").collect()) == expected
    assert order(AR.read_archive(spark, root, "batch_id").collect()) == expected


def test_a_streamed_batch_is_archived_by_the_tasks_that_read_it(spark, scratch):
    values = [access_line(f"10.0.0.{i % 7}") for i in range(100)] + [None, "", "10.0.0.9 - -"]
    stage(topic_records(spark, values), f"{scratch}/topic", "a")
    folders = J.JobFolders(f"{scratch}/last_seen")
    lines = J.access_lines(stream_topic(spark, f"{scratch}/topic", fmt="parquet", starting="earliest"))
    J.finish(J.start_last_seen_by_ip(lines, folders, trigger=J.available_now()))
    archive = AR.read_archive(spark, folders.archive, "batch_id")
    assert len(archive.inputFiles()) == 1
    expected = [(0, f"10.0.0.{i % 7},01/Nov/2026:10:00:00") for i in range(100)]
    assert sorted(tuple(r) for r in archive.collect()) == sorted(expected)
    assert spark.read.parquet(folders.quarantine).count() == 3


def test_log_folder_reads_each_file_once(spark, scratch):
    logs = f"{scratch}/logs"
    os.makedirs(logs)
    with open(f"{logs}/access.log.2", "w") as f:
        f.write("10.0.0.1 - - [01/Nov/2026:10:00:00 +0000] a\n\n\t tab line\r\n")
    with open(f"{logs}/access.log.1", "w") as f:
        f.write("10.0.0.2 - - [01/Nov/2026:11:00:00 +0000] b")
    batch = {(os.path.basename(r.path), r.line_no): r.line for r in read_log_folder(spark, logs).collect()}
    assert batch == {
        ("access.log.2", 1): "10.0.0.1 - - [01/Nov/2026:10:00:00 +0000] a",
        ("access.log.2", 2): "",
        ("access.log.2", 3): "\t tab line\r",
        ("access.log.1", 1): "10.0.0.2 - - [01/Nov/2026:11:00:00 +0000] b",
    }

    out, cp = f"{scratch}/lines", f"{scratch}/cp"

    def run():
        lines = stream_log_folder(spark, logs, max_files_per_trigger=1)
        J.finish([J.start_log_landing(lines, out, cp)])

    run()
    with open(f"{logs}/access.log.2", "a") as f:
        f.write("appended later\n")  # an append to a file already read is ignored
    run()
    forget_last_commit(cp)
    run()
    landed = spark.read.parquet(out)
    assert landed.count() == 4
    assert {(os.path.basename(r.path), r.line_no): r.line for r in landed.collect()} == batch
    assert distinct_lines(spark.read.parquet(out).unionByName(spark.read.parquet(out))).count() == 4


def test_state_table_reads_snapshot_plus_newer_batches(spark, scratch):
    path = f"{scratch}/table"
    kind = "ip string, visits bigint"
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5), ("d", 1)]]
    create_table(spark.createDataFrame([("z", 9), ("a", 0)], kind), path)
    create_table(spark.createDataFrame([("other", 1)], kind), path)  # the table is there already

    def current():
        return {r.ip: r.visits for r in read_current(spark, path, ["ip"]).collect()}

    assert current() == {"z": 9, "a": 0}
    for i, rows in enumerate(batches):
        write_changes(spark.createDataFrame(rows, kind), path, i)
        if i == 2:
            compact(spark, path, ["ip"], 2)
    want = {"a": 2, "b": 5, "c": 1, "d": 1, "z": 9}
    assert current() == want
    # Only batches after the snapshot are opened.
    opened = {os.path.relpath(f.split(":", 1)[1].lstrip("/"), path.lstrip("/")) for f in read_current(spark, path, ["ip"]).inputFiles()}
    assert {os.path.dirname(f) for f in opened} == {"upto=2/table", "upto=2/changes/batch_id=3"}
    # A batch and its snapshot written again change nothing.
    write_changes(spark.createDataFrame(batches[2], kind), path, 2)
    compact(spark, path, ["ip"], 2)
    assert current() == want


def test_a_large_batch_is_written_by_many_tasks(spark, scratch):
    path = f"{scratch}/table"
    keys = spark.range(200_000).selectExpr("sha2(string(id), 256) ip", "id visits")
    create_table(keys.limit(0), path)
    write_changes(keys.limit(10), path, 0)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        write_changes(keys, path, 1)
    finally:
        spark.conf.unset(size)
    written = [f for f in read_current(spark, path, ["ip"]).inputFiles() if "batch_id=" in f]
    assert sum("batch_id=0" in f for f in written) == 1 and sum("batch_id=1" in f for f in written) > 4


def test_a_streamed_file_is_spread_over_tasks(spark, scratch):
    logs = f"{scratch}/logs"
    os.makedirs(logs)
    text = [access_line(f"10.0.0.{i % 250}") + f" {i}" for i in range(2000)]
    with open(f"{logs}/access.log.1", "w") as f:
        f.write("\n".join(text))
    tasks = []
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        q = (stream_log_folder(spark, logs).writeStream.trigger(availableNow=True)
             .option("checkpointLocation", f"{scratch}/a")
             .foreachBatch(lambda batch, _: tasks.append(batch.select("block").distinct().count())).start())
        J.finish([q, J.start_log_landing(stream_log_folder(spark, logs), f"{scratch}/out", f"{scratch}/b")])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tasks[0] > 5
    assert [r.line for r in spark.read.parquet(f"{scratch}/out").orderBy("line_no").collect()] == text


def test_log_folder_numbers_lines_across_splits(spark, scratch):
    logs = f"{scratch}/logs"
    os.makedirs(logs)
    texts = {
        "access.log.1": "".join(f"10.0.0.{i} - - [01/Nov/2026:10:00:{i:02d} +0000] x\n" for i in range(40)),
        "access.log.2": "a\r\n\nb\n" * 30 + "last line without newline",
        "access.log.3": "",
    }
    for name, text in texts.items():
        with open(f"{logs}/{name}", "w") as f:
            f.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        df = read_log_folder(spark, logs)
        splits = spark.read.text(logs).select("_metadata.file_path", "_metadata.file_block_start")
        assert splits.distinct().count() > 10
        got = {(os.path.basename(r.path), r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {}
    for name, text in texts.items():
        lines = text[:-1].split("\n") if text.endswith("\n") else (text.split("\n") if text else [])
        want.update({(name, i + 1): line for i, line in enumerate(lines)})
    assert got == want
