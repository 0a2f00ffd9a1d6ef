"""Delivered files read as they come: compressed dumps and headerless CSV."""

import bz2

from cairn.plans import climate, links
from cairn.sources.dump import read_pages
from cairn.sources.weather import read_readings

PAGE = '{}:<html><div id="bodyContent">{}</div></html>\n'


def test_compressed_dumps(spark, scratch):
    anchors = "".join(f'<a href="../x/{name}.html">{name}</a>' for name in ("B", "C"))
    for name, text in (("one", PAGE.format("A", anchors) + PAGE.format("B", "")), ("two", PAGE.format("C", anchors[: len(anchors) // 2]) + "no record\n")):
        with bz2.open(f"{scratch}/{name}.bz2", "wt") as file:
            file.write(text)
    pages = read_pages(spark, f"{scratch}/*.bz2").collect()
    assert {(r.file_name, r.page) for r in pages} == {("one.bz2", "A"), ("one.bz2", "B"), ("two.bz2", "C")}
    assert all(r.html.startswith("<html>") and r.html.endswith("</html>") for r in pages)
    top = links.run_top_pages(spark, [f"{scratch}/*.bz2"], f"{scratch}/top", f"{scratch}/state").collect()
    assert [r.id for r in top] == ["B", "C", "A"]


def test_csv_files(spark, scratch):
    for year, text in ((2000, "S,20000101,TMAX,10,,,X\nS,20000101,PRCP,x\nshort,line\n"), (2001, "S,20010101,TMAX,20\nT,20010199,TMIN,+3")):
        with open(f"{scratch}/{year}.csv", "w") as file:
            file.write(text)
    found = {(r.file_name, r.station, str(r.obs_date), r.element, r.value) for r in read_readings(spark, f"{scratch}/*.csv").collect()}
    assert found == {
        ("2000.csv", "S", "2000-01-01", "TMAX", 10), ("2000.csv", "S", "2000-01-01", "PRCP", None),
        ("2001.csv", "S", "2001-01-01", "TMAX", 20), ("2001.csv", "T", "None", "TMIN", 3),
    }
    climate.run_station_means(spark, [f"{scratch}/*.csv"], f"{scratch}/means")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/means").collect()) == ["S, NA, 15.0", "T, 3.0, NA"]
