"""Write the payroll catalog and the operation feed as the XML files that the readers take."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.dates import text_iso_date
from payloom.sources.catalog import Catalog
from payloom.sources.feeds import Feeds
from payloom.sources.xml_feed import CATALOG_ELEMENTS, DOCUMENT, OPERATION_ELEMENTS

#: Characters with a meaning inside attributes, and what stands for them.
MARKUP = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\t": "&#9;", "\n": "&#10;", "\r": "&#13;"}
#: Characters that no XML document can hold.
UNWRITABLE = r"[\x00-\x08\x0B\x0C\x0E-\x1F￾￿]"


def _element(name: str, attributes: dict[str, Column]) -> Column:
    """An element with its attributes; null values have none. Characters that XML can't hold are left out."""

    def written(attribute: str, value: Column) -> Column:
        for character, reference in MARKUP.items():
            value = F.replace(value, F.lit(character), F.lit(reference))
        value = F.regexp_replace(value, UNWRITABLE, "")
        return F.coalesce(F.concat(F.lit(f' {attribute}="'), value, F.lit('"')), F.lit(""))

    return F.concat(F.lit(f"<{name}"), *[written(a, v) for a, v in attributes.items()], F.lit("/>"))


def write_xml_feeds(feeds: Feeds, path: str, compression: str = "none") -> None:
    """One XML file for each feed file, in a ``feed_file=`` folder below ``path``.

    Days stand in date order, a line for each element. Every day element is kept, also repeated and
    empty ones, and dates that only operations name get one too. Operations of a kind are in ``pos`` order.
    Compressed files (``gzip``) take about a tenth of the disk, but each is read by one task.
    """

    def lines(rows: DataFrame, text: Column, part: int, day: Column, pos: Column | int = 0, kind: int = 0) -> DataFrame:
        place = F.struct(day.alias("day"), F.lit(part).alias("part"), F.lit(kind).alias("kind"), F.lit(pos).cast("int").alias("pos"))
        return rows.select("feed_file", place.alias("place"), text.alias("value"))

    named = feeds.days.distinct().select("feed_file", "op_date")
    dates = reduce(DataFrame.union, [rows.select("feed_file", "op_date") for rows in feeds.ops.values()], named).distinct()
    files, repeated = dates.select("feed_file").distinct(), named.groupBy("feed_file", "op_date").count().where("count > 1")
    day, opening = F.col("op_date"), F.concat(F.lit('<FechaOperacion Fecha="'), text_iso_date(F.col("op_date")), F.lit('">'))
    parts = [
        lines(files, F.lit("<Operaciones>"), 0, F.lit(None).cast("date")),  # nulls sort first
        lines(dates, opening, 1, day),
        lines(dates, F.lit("</FechaOperacion>"), 3, day),
        lines(repeated, F.repeat(F.concat(opening, F.lit("</FechaOperacion>")), (F.col("count") - 1).cast("int")), 4, day),
        lines(files, F.lit("</Operaciones>"), 5, F.lit("9999-12-31").cast("date")),
    ]
    for i, (kind, (element, columns)) in enumerate(OPERATION_ELEMENTS.items()):
        attributes = {DOCUMENT: F.col("document")} | {attribute: F.col(c) for c, attribute in columns.items()}
        parts.append(lines(feeds.ops[kind], _element(element, attributes), 2, day, F.col("pos"), i))
    # Repeated deliveries share their place. They are dropped where a file is put together, so rows move only once.
    every = reduce(DataFrame.unionByName, parts).repartition("feed_file").dropDuplicates(["feed_file", "place"])
    ordered = every.sortWithinPartitions("feed_file", "place").select("feed_file", "value")
    ordered.write.mode("errorifexists").partitionBy("feed_file").text(path, compression=compression)


def write_xml_catalog(catalog: Catalog, path: str) -> None:
    """The catalog as one ``Datos`` document."""

    def value(column: Column, kind: str) -> Column:
        if kind == "minute":
            return F.format_string("%02d:%02d", F.floor(column / 60), column % 60)
        return column.cast("int").cast("string") if kind == "flag" else column.cast("string")

    def listed(name: str) -> Column:
        outer, inner, columns = CATALOG_ELEMENTS[name]
        entries = F.transform(name, lambda e: _element(inner, {a: F.when(e[c].isNotNull(), value(e[c], kind)) for c, (a, kind) in columns.items()}))
        return F.concat(F.lit(f"<{outer}>\n"), F.array_join(entries, "\n"), F.lit(f"\n</{outer}>\n"))

    document = F.concat(F.lit("<Datos>\n"), *map(listed, CATALOG_ELEMENTS), F.lit("</Datos>"))
    catalog.document.select(document.alias("value")).coalesce(1).write.mode("errorifexists").text(path)
