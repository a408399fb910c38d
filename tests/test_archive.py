import os

from pyspark.sql import functions as F

from landfall.operators.joins import broadcast_if_small
from landfall.session import new_run_dir
from landfall.streaming import archive


def test_files_roll_by_size_across_restarts(spark):
    run = new_run_dir(spark, "t-archive")
    # Made-up files: repeated and blank lines, a carriage return, a line longer than an archive file, an empty file.
    arrivals = [{"a/1.txt": ["x" * 30, "", "x" * 30, "é\r"], "a/2.txt": ["y" * 250, "short"]}, {"b/empty.txt": []},
                {"b/3.txt": [f"line {i}" for i in range(60)]}, {"a/4.txt": ["end"]}]
    want = []
    for step in arrivals:
        for name, lines in step.items():
            path = f"{run}/in/{name}"
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", newline="") as file:
                file.write("".join(f"{line}\n" for line in lines))
            want += [(f"/{name[:2]}", name[2:], i, line) for i, line in enumerate(lines, 1)]
        archive.archive_text(spark, f"{run}/in", f"{run}/out", f"{run}/ck", max_bytes=100, max_files_per_trigger=1)
    got = archive.restored_lines(spark, f"{run}/out").collect()
    assert sorted(tuple(row)[:4] for row in got) == sorted(want)
    held = {}
    for row in got:
        held.setdefault(row["archive_file"], []).append((row["archive_line"], len(row["line"].encode()) + 1))
    assert all(sorted(number for number, _ in rows) == list(range(1, len(rows) + 1)) for rows in held.values())
    sizes = {name: sum(size for _, size in rows) for name, rows in held.items()}
    assert all(size <= 100 or len(held[name]) == 1 for name, size in sizes.items())
    assert len(held) <= 2 * sum(sizes.values()) / 100 + 1
    # What an aborted run left behind isn't read, and a batch that is run again adds nothing.
    left = spark.read.parquet(f"{run}/out/index").withColumn("attempt", F.lit("try-aborted")).collect()
    spark.createDataFrame(left, archive._INDEX).write.mode("append").parquet(f"{run}/out/index")
    archive._add_batch(archive.list_files(spark, f"{run}/in"), 0, f"{run}/in", f"{run}/out", 100)
    assert archive.archive_index(spark, f"{run}/out").count() == len(want)


def test_text_is_never_broadcast(spark, capsys):
    run = new_run_dir(spark, "t-archive")
    os.makedirs(f"{run}/in/a")
    with open(f"{run}/in/a/1.txt", "w") as file:
        file.write("one\ntwo\n")
    archive.archive_text(spark, f"{run}/in", f"{run}/out", f"{run}/ck")
    archive.restored_lines(spark, f"{run}/out").explain()
    assert "SortMergeJoin [archive_file" in capsys.readouterr().out


def test_a_side_too_large_to_broadcast_leaves_the_other_alone(spark, capsys):
    rows = spark.range(10)
    joined = rows.join(broadcast_if_small(spark.range(5), max_bytes=1), "id")
    joined.explain()
    assert "SortMergeJoin" in capsys.readouterr().out
    assert joined.count() == 5
