"""End-to-end tests that each corpus command reads its input tables and writes its output."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flightlens.llm.cli import main


@pytest.mark.parametrize(
    ("command", "column"),
    [
        ("extract-text", "text"),
        ("score-quality", "score"),
        ("score-toxicity", "passages"),
        ("fingerprint", "tree"),
        ("drop-near-duplicates --radius 3", "text"),
        ("cut-repeats --window 50", "removed"),
        ("mix --budget 0.05", "text"),
        ("count-tokens", "n_tokens"),
        ("encode", "token_ids"),
        ("find-neighbours --neighbours 3", "rank"),
    ],
)
def test_command_writes_output(spark, small_dir, tmp_path, command, column):
    for table_path in Path(small_dir).iterdir():
        (tmp_path / table_path.name).symlink_to(table_path)
    pq.write_table(
        pa.table({"source": ["src0", "src1"], "weight": [3, 1]}),
        tmp_path / "source_weights.parquet",
    )
    main([*command.split(), str(tmp_path), str(tmp_path / "out")])
    output_values = pq.read_table(tmp_path / "out")[column]
    assert len(output_values) > 0 and output_values.null_count == 0
