import os

from ratelake.__main__ import main


def test_run_whole_and_single_stage(spark, sf0001, scratch):
    root = os.path.join(scratch, "lake")
    assert main(["run", "--tables", sf0001, "--root", root]) == 0
    assert os.path.isdir(os.path.join(root, "gold"))
    assert main(["run", "--root", os.path.join(scratch, "empty"), "--stage", "gold"]) == 0
