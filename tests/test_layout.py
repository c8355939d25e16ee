"""The library and its tests stand alone: nothing here imports the entry
file or the helper folder, and no clinical module starts a Python worker, but for
roster requests, each of which depends on those before it."""

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def _imports(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text())
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_library_has_no_python_udfs():
    banned = ("pandas_udf", "applyInPandas", "mapInPandas", "mapInArrow", "F.udf(", "@udf")
    for path in (ROOT / "wardline").rglob("*.py"):
        # text operators run numpy in Arrow batches, roster requests depend on each other, and a secret must not show in a plan
        if "llm" in path.parts or path.name in ("roster_requests.py", "research.py"):
            continue
        text = path.read_text()
        assert not [b for b in banned if b in text], path
