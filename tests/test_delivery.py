"""Loading hand-made source files."""

from panelcast.sources import delivery
from panelcast.sources.tables import TABLE_SCHEMAS


def write(path, text, encoding="utf-8"):
    path.write_bytes(text.encode(encoding))


def test_delivery(spark, tmp_path):
    """Made-up files: accents, the code NA, dots between thousands, empty fields, fields that some objects lack."""
    source, target = tmp_path / "in", tmp_path / "out"
    (source / "weather_daily").mkdir(parents=True)
    cases = "iso,sex,age,day,cases,hosp,icu,deaths\nNA,H,0-9,2021-01-01,3,,0,0\n vm ,M,80+,2021-01-02,1,1,1,\n"
    write(source / "case_counts.csv", cases)
    write(source / "cases_over_60.csv", cases.split("\n")[0] + "\n")
    write(source / "region_codes.csv", 'provincia,provincia_iso\nCAÑONDO,NA\nOLIVÁN,\n')
    write(source / "census_population.csv",
          "provincias;sexo;edad;nacionalidad;anio;total\n02 Cañondo ;Total;Todas;Total;2020;1.331.000\n03 Oliván;Total;Todas;Total;2021;\n", "latin-1")
    write(source / "weather_daily" / "CAÑONDO_1.json",
          '[{"provincia": "CAÑONDO", "fecha": "2021-01-01", "altitud": 12, "prec": "0,2"},\n {"fecha": "2021-01-02", "temp_med": "Ip"}]', "latin-1")
    report = {r["file_name"]: tuple(r)[2:] for r in delivery.load_delivery(spark, str(source), str(target)).collect()}

    def table(name):
        return spark.read.parquet(str(target / f"{name}.parquet"))

    assert table("case_counts").schema.simpleString() == TABLE_SCHEMAS["case_counts"].simpleString()
    assert sorted(map(tuple, table("case_counts").collect())) == [
        (" vm ", "M", "80+", "2021-01-02", 1, 1, 1, None), ("NA", "H", "0-9", "2021-01-01", 3, None, 0, 0)]
    assert table("cases_over_60").count() == 0
    assert sorted(map(tuple, table("region_codes").collect())) == [("CAÑONDO", "NA"), ("OLIVÁN", "")]
    assert {(r["provincias"], r["total"]) for r in table("census_population").collect()} == {("02 Cañondo ", "1.331.000"), ("03 Oliván", None)}
    weather = {r["fecha"]: r for r in table("weather_daily").collect()}
    assert (weather["2021-01-01"]["provincia"], weather["2021-01-01"]["altitud"], weather["2021-01-01"]["prec"]) == ("CAÑONDO", 12, "0,2")
    assert weather["2021-01-02"]["altitud"] is None and weather["2021-01-02"]["temp_med"] == "Ip"
    assert report["CAÑONDO_1.json"] == (2, 5, 34, 32)
    assert report["case_counts.csv"] == (2, 8, 2, 34)
    assert report["region_codes.csv"] == (2, 2, 0, 15)
