"""Thresholds and parameters, grouped in frozen dataclasses.

Every rule that decides which rows survive lives here, so a job can be rerun
with other values without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class BoundingBox:
    """Open longitude/latitude box; points on the edge are outside."""

    # City bounding box used to drop implausible trip endpoints.
    min_lon: float = -74.257159
    max_lon: float = -73.699215
    min_lat: float = 40.495992
    max_lat: float = 40.915568


@dataclass(frozen=True)
class CleaningRules:
    """Rules that turn raw meter records into clean trips.

    ``distance_factor`` multiplies the metered distance. The default keeps the
    factor the legacy cleaner applied (1.160934); 1.60934 converts miles to km.
    """

    distance_factor: float = 1.160934
    min_distance: float = 0.5
    max_distance: float = 100.0
    min_fare: float = 2.5
    bbox: BoundingBox = field(default_factory=BoundingBox)


@dataclass(frozen=True)
class DensityRules:
    """How hotspot density is counted and classified."""

    radius_km: float = 0.5
    busy_above: int = 3
    quiet_below: int = 3


@dataclass(frozen=True)
class GradeImputation:
    """Seeded, per-restaurant grade for restaurants with no grade on record."""

    seed: int = 42
    a_upto: int = 33
    b_upto: int = 66


# Earth radius in km used by every great-circle distance.
EARTH_RADIUS_KM = 6371.0

# Default cell size, in degrees, of heat-map grids.
DEFAULT_CELL_DEG = 0.005

# Fixed departure the legacy recommender used for candidate fare requests.
CANDIDATE_WEEKDAY = "FRIDAY"
CANDIDATE_SLOT = 0

# Spark ML settings the legacy fare and hotspot jobs fixed.
FARE_SPLIT_SEED = 42
FARE_TRAIN_FRACTION = 0.7
TRIAL_TRAIN_FRACTION = 0.8
MAX_CATEGORIES = 4
