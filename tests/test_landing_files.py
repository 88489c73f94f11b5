"""Reading dropped CSV files from a folder gives the same landing lines the loaders consume."""

import os
import tempfile
from ledgerline.sources.ledger import read_landing_files


def test_a_file_split_over_many_tasks_keeps_its_line_numbers(spark):
    root = tempfile.mkdtemp(prefix="drops-")
    folder = os.path.join(root, "inbound", "20261202", "b1")
    os.makedirs(folder)
    # Made-up order-line drop, long enough to be cut into many splits; some lines end in a CR.
    body = ["order_id,product_id,unit_price,quantity,discount"]
    body += [f"{1000 + i},{i % 17},{i % 50}.25,{1 + i % 9},0.{i % 3}" + ("\r" if i % 5 == 0 else "") for i in range(400)]
    with open(os.path.join(folder, "order_lines.csv"), "w", newline="") as f:
        f.write("\n".join(body) + "\n")
    settings = {"spark.sql.files.maxPartitionBytes": "512", "spark.sql.files.openCostInBytes": "0",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        splits = spark.read.text(folder).select("_metadata.file_block_start").distinct().count()
        got = sorted((r.line_no, r.line) for r in read_landing_files(spark, root).collect())
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert splits > 10
    assert got == [(i + 1, text) for i, text in enumerate(body)]
