"""Landed JSON documents and CSV exports read back with declared schemas.

The documents written here are made up for the test; one is deliberately
truncated to stand for a failed download.
"""

import json
import os

from gridline.operators import feeds
from gridline.sources import tables


def test_json_feed_keys_from_path_and_bad_documents(spark, data_root, tmp_path):
    schema = spark.read.parquet(os.path.join(data_root, "sf0.001", "entry_lists.parquet")).drop("race_id").schema
    folder = tmp_path / "entries"
    for race, names in (("r-1", ["Ada Quill", "Bo Ren"]), ("r-2", ["Cy Vale"])):
        (folder / race).mkdir(parents=True)
        doc = {"fetched_at": "2024-05-01T10:00:00Z",
               "entry_list": [{"driver": {"id": f"{race}-{i}", "full_name": n}, "car": None} for i, n in enumerate(names)]}
        (folder / race / "entry_list.json").write_text(json.dumps(doc))
    (folder / "r-3").mkdir()
    (folder / "r-3" / "entry_list.json").write_text('{"fetched_at": "2024-05-01T10:00:00Z", "entry_list": [{"dri')
    docs = tables.read_json_feed(spark, str(folder / "*" / "entry_list.json"), schema, r"/([^/]+)/entry_list\.json$")
    assert sorted(r["race_id"] for r in docs.collect()) == ["r-1", "r-2"]
    flat = feeds.flatten_entries(docs)
    assert sorted((r["race_id"], r["driver_full_name"]) for r in flat.collect()) == [
        ("r-1", "Ada Quill"), ("r-1", "Bo Ren"), ("r-2", "Cy Vale")]
