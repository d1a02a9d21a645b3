"""Analyses of the station network that need to know where stations stand.

Inputs are the latest row per (stationId, day), see
:func:`gristmill.operators.climate.latest_station_days`, and parsed station rows.
Only stations listed exactly once with a usable latitude and longitude take part.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristmill.operators.climate import MISSING_TEMP, with_normals
from gristmill.operators.weather import unique_stations

EARTH_RADIUS_KM = 6371.0
CELL_DEGREES = 5


def _degrees(text: Column, limit: int) -> Column:
    """A decimal number within -limit to limit, null for anything else."""
    value = F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), text.try_cast("double"))
    return F.when(F.abs(value) <= limit, value)


def located_stations(stations: DataFrame) -> DataFrame:
    """``stationId``, ``lat`` and ``lon`` of stations listed once at a usable place."""
    return (unique_stations(stations)
            .select("stationId", _degrees(F.col("stationLatitude"), 90).alias("lat"),
                    _degrees(F.col("stationLongitude"), 180).alias("lon"))
            .where("lat is not null and lon is not null"))


def yearly_temperature_index(latest: DataFrame, stations: DataFrame) -> DataFrame:
    """Per year the network's mean departure from normal, whatever stations report.

    Anomalies are averaged per station, then per cell of 5 by 5 degrees, so
    neither a warm station that joins nor a crowded region moves the result;
    cells then weigh by their area. A cell holds its southern and western edges.
    """
    yearly = (with_normals(latest).where(F.col("meanTemp") != MISSING_TEMP)
              .groupBy("stationId", F.col("day").substr(1, 4).alias("year"))
              .agg(F.avg(F.col("meanTemp") - F.col("normal")).alias("anomaly")))
    row = F.least(F.floor(F.col("lat") / CELL_DEGREES), F.lit(90 // CELL_DEGREES - 1))
    column = F.pmod(F.floor(F.col("lon") / CELL_DEGREES), F.lit(360 // CELL_DEGREES))
    cells = (yearly.join(located_stations(stations), "stationId")
             .groupBy("year", row.alias("row"), column.alias("column"))
             .agg(F.count("*").alias("stations"), F.avg("anomaly").alias("anomaly")))
    weight = F.cos(F.radians((F.col("row") + 0.5) * CELL_DEGREES))
    return cells.groupBy("year").agg(F.sum("stations").alias("stations"), F.count("*").alias("cells"),
                                     (F.sum(F.col("anomaly") * weight) / F.sum(weight)).alias("anomaly"))


def neighbouring_stations(located: DataFrame, radius_km: float) -> DataFrame:
    """Pairs (``stationId``, ``neighbour``) of different stations at most ``radius_km`` apart, both ways.

    Stations are binned into cubes as wide as the radius's chord, so each is
    compared only with those in its own and the adjoining cubes. This also holds
    at the poles and across the date line.
    """
    chord = 2 * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2)) + 1e-9
    lat, lon = F.radians("lat"), F.radians("lon")
    cube = [F.floor(x / chord) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    placed = located.select("stationId", lat.alias("lat"), lon.alias("lon"), F.array(*cube).alias("cube"))
    around = F.array(*(F.array(*(F.col("cube")[i] + step for i, step in enumerate(steps)))
                       for steps in product((-1, 0, 1), repeat=3)))
    others = placed.select(F.col("stationId").alias("neighbour"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
                           F.explode(around).alias("cube"))
    half = (F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2)
            + F.cos("lat") * F.cos("lat2") * F.pow(F.sin((F.col("lon2") - F.col("lon")) / 2), 2))
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return (placed.join(others, "cube").where((F.col("stationId") != F.col("neighbour")) & (distance <= radius_km))
            .select("stationId", "neighbour"))


def fill_missing_from_neighbours(latest: DataFrame, stations: DataFrame, radius_km: float = 1200.0) -> DataFrame:
    """An estimate for each station-day without a mean temperature.

    It is the station's own normal for the month plus the mean departure from
    normal of the stations around it on that day; null without a neighbour that
    reported, or without a normal.
    """
    located = located_stations(stations)
    days = with_normals(latest).join(located.select("stationId"), "stationId").select("stationId", "day", "meanTemp", "normal")
    missing = days.where(F.col("meanTemp") == MISSING_TEMP).select("stationId", "day", "normal")
    reported = days.where(F.col("meanTemp") != MISSING_TEMP).select(
        F.col("stationId").alias("neighbour"), "day", (F.col("meanTemp") - F.col("normal")).alias("anomaly"))
    return (missing.join(neighbouring_stations(located, radius_km), "stationId", "left")
            .join(reported, ["neighbour", "day"], "left")
            .groupBy("stationId", "day")
            .agg(F.count("anomaly").alias("neighbours"), (F.first("normal") + F.avg("anomaly")).alias("mean_temp")))
