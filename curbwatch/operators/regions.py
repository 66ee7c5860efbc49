"""Connected-component labelling that merges adjacent grid cells into regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.operators.graphs import connected_components

# Node IDs are row-major (row * stride + column), so they sort by row and then by column.
_ROW_STRIDE = 2**32


def label_regions(cells: DataFrame) -> DataFrame:
    """Add `region_y` and `region_x`, the coordinates of the smallest cell in each cell's 8-connected region.

    `cells` must have one row per `cell_y` and `cell_x`, and is read three times.
    """
    nodes = cells.withColumn(
        "node", F.expr(f"cell_y * {_ROW_STRIDE} + cell_x + {_ROW_STRIDE // 2}")
    )
    forward_neighbours = f"array(node + 1, node + {_ROW_STRIDE - 1}, node + {_ROW_STRIDE}, node + {_ROW_STRIDE + 1})"
    edges = nodes.selectExpr("node AS a", f"explode({forward_neighbours}) AS b").join(
        nodes.selectExpr("node AS b"), "b", "left_semi"
    )
    return nodes.join(connected_components(edges), "node", "left").selectExpr(
        *cells.columns,
        "shiftright(coalesce(component, node), 32) AS region_y",
        f"pmod(coalesce(component, node), {_ROW_STRIDE}) - {_ROW_STRIDE // 2} AS region_x",
    )
