"""Check that a cell tree's disk usage does not grow with its depth."""

from newsloom.operators import cell_tree
from newsloom.session import materialize
from tests.test_density_storage import list_checkpoints


def test_only_deepest_level_retains_members_checkpoint(spark, monkeypatch):
    monkeypatch.setattr(cell_tree, "FAN_OUT", 3)
    members_df = materialize(
        spark.range(90).selectExpr(
            "id", "0L AS cell", "array(double(id), 0D) AS features"
        )
    )
    checkpoints_before = list_checkpoints(spark)
    tree = cell_tree.CellTree.fit(members_df, cell_points=10)
    assert len(tree.levels) == 2
    assert len(list_checkpoints(spark) - checkpoints_before) <= 2 * len(tree.levels) + 1
    assert tree.members.count() == 90
