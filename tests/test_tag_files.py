"""Tag files: good ones become flags, unreadable ones are set aside whole with the reason."""

from __future__ import annotations

import datetime as dt
import json

from lotpulse.plans import tag_files
from lotpulse.session import run_dir

# Replies made up for the test; response i belongs to account 100 + i, response 9 to none.
REPLIES = {
    1: ("complaint_tags", [1, 2], '{"1": [" FEES ", "nonsense"], "3": 5}'),
    2: ("praise_tags", [1, 3], '{"1": ["fees", "website_ease"], "2": ["trust_reliability", "trust_reliability"]}'),
    3: ("complaint_tags", [4], '{"1": [5]}'),
    4: ("complaint_tags", [5], 'Sure!\n```json\n{"1": ["fees"]}\n```'),
    5: ("praise_tags", [6], '{"1": null}'),
    6: ("complaint_tags", [9, 77], '{"1": ["fees"], "2": ["fees"]}'),
    7: ("topic_discovery", [1], '{"1": ["fees"]}'),
    8: ("complaint_tags", [7], '["fees"]'),
}


def test_files_to_flags(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [(i, task, ids, reply, at) for i, (task, ids, reply) in REPLIES.items()]
    rows.append((1, "complaint_tags", [1, 2], '{"1": ["payment_settlement"]}', at - dt.timedelta(1)))  # an earlier try
    replies = spark.createDataFrame(rows, "batch_id long, task string, response_ids array<long>, reply string, replied_at timestamp")
    responses = spark.createDataFrame([(i, 100 + i if i < 9 else None) for i in range(1, 10)], "response_id long, entity_id long")
    path = run_dir(spark, "tag_files_test")
    tag_files.write_tag_files(replies, responses, path)
    files = tag_files.read_tag_files(spark, path).collect()
    assert len(files) == 7
    batch = {int(f.file.split("batch_id=")[1].split("/")[0]): f for f in files}
    assert json.loads(batch[1].content) == {"classifications": [
        {"entity_id": 101, "categories": [" FEES ", "nonsense"]}, {"entity_id": 102, "categories": []}]}
    assert batch[4].content.strip() == REPLIES[4][2]
    assert {i: f.reason for i, f in batch.items() if f.reason} == {
        3: tag_files.NOT_TEXTS, 4: tag_files.NOT_AN_OBJECT, 5: tag_files.NOT_TEXTS, 8: tag_files.NOT_AN_OBJECT}
    flags = {r.entity_id: {c: v for c, v in r.asDict().items() if v and c != "entity_id"}
             for r in tag_files.account_flags(tag_files.read_tag_files(spark, path)).collect()}
    assert flags == {101: {"topic_fees": -1, "topic_website": 1}, 102: {}, 103: {"topic_trust": 1}}


def test_files_are_written_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(tag_files, "FILES_PER_TASK", 5)
    at = dt.datetime(2025, 1, 1)
    replies = spark.createDataFrame([(i, "praise_tags", [i], '{"1": []}', at) for i in range(60)],
                                    "batch_id long, task string, response_ids array<long>, reply string, replied_at timestamp")
    path = run_dir(spark, "tag_files_test")
    tag_files.write_tag_files(replies, spark.createDataFrame([], "response_id long, entity_id long"), path)
    names = [f.file.rsplit("/", 1)[1] for f in tag_files.read_tag_files(spark, path).collect()]
    assert len(names) == 60
    assert len({name.split("-")[1] for name in names}) > 8  # the number of the task that wrote the file
