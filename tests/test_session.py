"""A plain local session needs nothing preset."""

import os
import subprocess
import sys

SCRIPT = """
from aerolog.session import checkpoint_root, get_session, work_dir
spark = get_session("local[1]", shuffle_partitions=1)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert checkpoint_root(spark) and checkpoint_root(spark) == checkpoint_root(spark)
spark.range(3).checkpoint().write.parquet(work_dir(spark) + "/numbers")
print("rows", spark.range(3).checkpoint().count())
"""


def test_checkpoints_work_without_any_configuration(tmp_path):
    settings = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "TMPDIR": str(tmp_path),
                "PYTHONPATH": os.pathsep.join(p for p in sys.path if p) + os.pathsep + os.getcwd()}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=settings, capture_output=True, text=True, timeout=300)
    assert "rows 3" in done.stdout, done.stderr[-2000:]
