"""DuckDB reference SQL for the projection job in ``boundaries``."""

from mapgrove.plans.shared_sql import SHAPE_POINTS_CTES, project_albers_sql

BOUNDARY_ALBERS_PROJECTION = f"WITH {SHAPE_POINTS_CTES} SELECT * EXCLUDE (lon, lat) FROM {project_albers_sql('shape_points')}"
