"""Station network analyses, against brute-force Python over invented stations."""

import math

import pytest

from gristmill.operators import network

# Invented stations: near both poles, across the date line, on cell edges, one listed twice, others at no usable place.
PLACES = {"a": ("+10.0", "+179.5"), "b": ("10.5", "-179.5"), "c": ("90", "0"), "d": ("89.5", "180"), "e": ("-90.0", "5"),
          "f": ("10", "180"), "x": ("", "3"), "y": ("91", "3"), "z": ("1e1", "3")}
STATION = ("stationId string, stationName string, stationCity string, stationState string, stationICAO string, "
           "stationLatitude string, stationLongitude string, stationElev string, stationBeginTime string, "
           "stationEndTime string")


def _stations(spark):
    rows = [(k, "", "", "", "", lat, lon, "", "", "") for k, (lat, lon) in PLACES.items()]
    return spark.createDataFrame(rows + [("twice", "", "", "", "", "0", "0", "", "", "")] * 2, STATION)


def _latest(spark, warmer=0.0):
    rows = [(s, f"{year}01{d:02d}", 9999.9 if (d + i) % 4 == 0 else round(30.0 + i * d + year % 7, 1) + (warmer if s == "b" else 0))
            for i, s in enumerate([*PLACES, "twice"]) for year in (2019, 2020) for d in range(1, 6)]
    return spark.createDataFrame(rows + [("a", "20200701", 9999.9)], "stationId string, day string, meanTemp double")


def _distance(p, q):
    (a, b), (c, d) = (tuple(math.radians(float(x)) for x in PLACES[s]) for s in (p, q))
    return 6371 * math.acos(max(-1, min(1, math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d))))


@pytest.mark.parametrize("radius", [60.0, 1200.0, 9000.0, 30000.0])
def test_neighbours_against_all_pairs(spark, radius):
    got = network.neighbouring_stations(network.located_stations(_stations(spark)), radius).collect()
    usable = "abcdef"
    assert sorted(map(tuple, got)) == [(p, q) for p in usable for q in usable if p != q and _distance(p, q) <= radius]


def test_missing_days_are_estimated_from_departures(spark):
    days = {(r.stationId, r.day): r.meanTemp for r in _latest(spark).collect()}

    def normal(s, month):
        found = [t for (k, d), t in days.items() if k == s and d[4:6] == month and t != 9999.9]
        return sum(found) / len(found) if found else None

    got = {(r.stationId, r.day): (r.neighbours, r.mean_temp) for r in
           network.fill_missing_from_neighbours(_latest(spark), _stations(spark)).collect()}
    assert set(got) == {k for k, t in days.items() if t == 9999.9 and k[0] in "abcdef"}
    for (s, d), (n, estimate) in got.items():
        near = [days[q, d] - normal(q, d[4:6]) for q in "abcdef"
                if q != s and _distance(s, q) <= 1200 and days.get((q, d), 9999.9) != 9999.9]
        own = normal(s, d[4:6])
        assert n == len(near)
        assert estimate == (pytest.approx(own + sum(near) / n) if n and own is not None else None)


def test_index_counts_cells_and_ignores_a_constant_shift(spark):
    got = {r.year: r for r in network.yearly_temperature_index(_latest(spark), _stations(spark)).collect()}
    shifted = network.yearly_temperature_index(_latest(spark, warmer=7.5), _stations(spark)).collect()
    # b and f share the cell that starts at -180
    assert {y: (r.stations, r.cells) for y, r in got.items()} == {"2019": (6, 5), "2020": (6, 5)}
    assert all(r.anomaly == pytest.approx(got[r.year].anomaly, abs=1e-9) for r in shifted)


def test_no_rows(spark):
    none = _latest(spark).limit(0)
    assert network.yearly_temperature_index(none, _stations(spark)).count() == 0
    assert network.fill_missing_from_neighbours(none, _stations(spark)).count() == 0
