"""What became of every value cell of a capture, so that faulty files are found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfseries.functions.capture import decimal_value
from perfseries.model import LABEL_PATTERN
from perfseries.operators import capture as C
from perfseries.plans.captures import CaptureFrames


def audited_cells(frames: CaptureFrames) -> DataFrame:
    """``file, section, line_id, position, text, outcome`` for every value cell.

    A value cell is a field from the third on of a line whose second field is a
    snapshot label, in a section that the import reads. The outcome is the first
    reason to leave it out, or 'imported':

    * ``no header``: the file names no columns for the section;
    * ``no time``: the label is all zeros or has no snapshot time;
    * ``no column``: the cell lies beyond the header's last column;
    * ``not a number``: the text is no finite decimal number.

    The line finds its header and time in outer joins, so no cell gets lost.
    """
    section = F.get("fields", 0)
    lines = (frames.parsed.withColumn("section", section)
             .filter(F.get("fields", 1).rlike(LABEL_PATTERN) & ~section.startswith("Z") & ~section.startswith("UARG")))
    lines = C.skip_metrics(C.filter_per_cpu(lines))
    timed = lines.join(frames.headers, ["file", "section"], "left").join(frames.snapshots, ["file", "label"], "left")
    cells = timed.select("file", "section", "line_id", "label", "ts", F.size("columns").alias("width"), F.col("columns").isNull().alias("bare"),
                         F.posexplode(F.slice("fields", 3, F.greatest(F.size("fields") - 2, F.lit(0)))).alias("i", "text"))
    outcome = (F.when(F.col("bare"), "no header")
               .when(F.col("ts").isNull() | F.col("label").rlike("^T0+$"), "no time")
               .when(F.col("i") >= F.col("width"), "no column")
               .when(decimal_value(F.col("text")).isNull(), "not a number").otherwise("imported"))
    return cells.select("file", "section", "line_id", (F.col("i") + 2).alias("position"), "text", outcome.alias("outcome"))


def audit_counts(cells: DataFrame) -> DataFrame:
    """``file, section, outcome, cells``; a file's rows add up to all its value cells."""
    return cells.groupBy("file", "section", "outcome").agg(F.count("*").alias("cells"))


def left_out(cells: DataFrame) -> DataFrame:
    """The quarantine: each cell that is not imported, with its place, text and the reason."""
    return cells.filter(F.col("outcome") != "imported")
