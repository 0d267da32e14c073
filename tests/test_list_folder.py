"""Reading a folder of list files with any names and contents, made up for the test."""

import json

from vitrine.sources.list_folder import read_list_folder


def test_every_file_below_the_folder_counts(spark, tmp_path):
    profiles = spark.createDataFrame([("mobile", "_mobile.json"), ("fridge", ".fridge.json"), ("laptop", "laptop")], "category string, list_name string")
    contents = {
        "1/_mobile.json": json.dumps(["u1", None, "u1"], indent=2).replace("\n", "\r\n"),
        "2/.fridge.json": json.dumps(["x" * 100_000, "é\u2028y"], ensure_ascii=False),
        "3/deeper/laptop": '["a",\r"b"]',
        "4/laptop": "[]",
        "5/laptop": '["cut',
        "6/Laptop": '["a"]',
        "7/laptop": b'["\xff"]',
        "8/laptop": "",
    }
    for name, body in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(body if isinstance(body, bytes) else body.encode())
    for folder in (str(tmp_path), f"file://{tmp_path}/"):
        entries, others = read_list_folder(spark, folder, profiles)
        assert sorted(tuple(r) for r in entries.select("file", "position", "category", "url").collect()) == [
            ("1/_mobile.json", 1, "mobile", "u1"), ("1/_mobile.json", 2, "mobile", None), ("1/_mobile.json", 3, "mobile", "u1"),
            ("2/.fridge.json", 1, "fridge", "x" * 100_000), ("2/.fridge.json", 2, "fridge", "é\u2028y"),
            ("3/deeper/laptop", 1, "laptop", "a"), ("3/deeper/laptop", 2, "laptop", "b"),
        ]
        assert {r.file: r.reason for r in others.collect()} == {"5/laptop": "bad_json", "6/Laptop": "unknown_list", "7/laptop": "bad_json", "8/laptop": "bad_json"}
