import os
import subprocess
import sys

from panelcast import session

SCRIPT = """
from panelcast.session import build_session, stable, work_root
spark = build_session(master="local[1]")
print(stable(spark.range(3)).count(), work_root(spark) == work_root(spark))
"""


def test_local_session_without_a_checkpoint_folder(tmp_path):
    root = os.path.dirname(os.path.dirname(session.__file__))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": root, "TMPDIR": str(tmp_path)}
    run = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=120)
    assert run.stdout.split()[-2:] == ["3", "True"], run.stderr[-2000:]
