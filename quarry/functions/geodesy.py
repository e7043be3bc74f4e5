"""Geodesic distance on the WGS-84 ellipsoid (Vincenty's inverse method, vectorised).

Runs inside an Arrow-batched pandas UDF: the iteration to convergence has
no closed form in SQL, and numpy evaluates a whole batch per step.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# WGS-84 semi-major axis (metres) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)


def vincenty_inverse(lat1, lon1, lat2, lon2, iterations: int = 200, tol: float = 1e-12, detour: bool = True) -> np.ndarray:
    """Distances in metres between arrays of points given in degrees."""
    a, f, b = WGS84_A, WGS84_F, WGS84_B
    phi1, phi2 = np.radians(lat1), np.radians(lat2)
    L = np.radians(lon2 - lon1)
    U1 = np.arctan((1 - f) * np.tan(phi1))
    U2 = np.arctan((1 - f) * np.tan(phi2))
    sinU1, cosU1, sinU2, cosU2 = np.sin(U1), np.cos(U1), np.sin(U2), np.cos(U2)
    lam = L.copy()
    active = np.ones_like(L, dtype=bool)
    sin_sigma = cos_sigma = sigma = cos2_alpha = cos_2sm = None
    for _ in range(iterations):
        sin_lam, cos_lam = np.sin(lam), np.cos(lam)
        sin_sigma = np.sqrt((cosU2 * sin_lam) ** 2 + (cosU1 * sinU2 - sinU1 * cosU2 * cos_lam) ** 2)
        cos_sigma = sinU1 * sinU2 + cosU1 * cosU2 * cos_lam
        sigma = np.arctan2(sin_sigma, cos_sigma)
        with np.errstate(invalid="ignore", divide="ignore"):
            sin_alpha = np.where(sin_sigma == 0, 0.0, cosU1 * cosU2 * sin_lam / sin_sigma)
            cos2_alpha = 1 - sin_alpha ** 2
            cos_2sm = np.where(cos2_alpha == 0, 0.0, cos_sigma - 2 * sinU1 * sinU2 / cos2_alpha)
        C = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
        new_lam = L + (1 - C) * f * sin_alpha * (
            sigma + C * sin_sigma * (cos_2sm + C * cos_sigma * (-1 + 2 * cos_2sm ** 2)))
        converged = np.abs(new_lam - lam) < tol
        lam = np.where(active, new_lam, lam)
        active &= ~converged
        if not active.any():
            break
    u2 = cos2_alpha * (a ** 2 - b ** 2) / b ** 2
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    delta_sigma = B * sin_sigma * (cos_2sm + B / 4 * (cos_sigma * (-1 + 2 * cos_2sm ** 2)
                                                       - B / 6 * cos_2sm * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos_2sm ** 2)))
    distance = b * A * (sigma - delta_sigma)
    distance = np.where(sin_sigma == 0, 0.0, distance)
    if active.any() and detour:
        distance[active] = _over_midpoints(*[np.asarray(x, dtype=float)[active] for x in (lat1, lon1, lat2, lon2)])
    return distance


def _over_midpoints(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Distance of nearly opposite points, for which the iteration fails: the shortest way over a point a quarter turn away."""
    turn = np.radians(np.arange(0.0, 360.0))[:, None]
    phi = np.radians(lat1)[None, :]
    mid_lat = np.degrees(np.arcsin(np.clip(np.cos(phi) * np.cos(turn), -1, 1)))
    mid_lon = lon1 + np.degrees(np.arctan2(np.sin(turn), -np.sin(phi) * np.cos(turn)))
    ways = [vincenty_inverse(lat1, lon1, lat, lon, detour=False) + vincenty_inverse(lat, lon, lat2, lon2, detour=False)
            for lat, lon in zip(mid_lat, mid_lon)]
    return np.min(ways, axis=0)


@F.pandas_udf(DoubleType())
def _ellipsoid_distance(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    values = vincenty_inverse(lat1.to_numpy(float), lon1.to_numpy(float), lat2.to_numpy(float), lon2.to_numpy(float))
    return pd.Series(values)


def ellipsoid_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Shortest distance in metres on the WGS-84 ellipsoid."""
    return _ellipsoid_distance(lat1, lon1, lat2, lon2)
