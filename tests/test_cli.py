"""Tests for the command-line interface."""

import io

from reelrank import cli
from reelrank.jobs import discover_jobs
from reelrank.sources.model_store import load_model
from reelrank.sources.table import Table


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    listed_jobs = [line.split(": ", 1) for line in io.StringIO(capsys.readouterr().out)]
    assert [name for name, description in listed_jobs if description.strip()] == list(
        discover_jobs()
    )


def test_end_to_end_from_export_to_user_recommendations(
    spark, odd_dir, tmp_path, capsys
):
    for job in ("export_ratings", "export_movies", "split_sizes"):
        cli.main(["run", job, "--data", odd_dir, "--output", str(tmp_path)])
    assert Table(spark, tmp_path / "results/split_sizes").read().count() == 1

    (tmp_path / "users.csv").write_text("userId\n4\n")
    input_args = [f"--{name}={tmp_path}/{name}.csv" for name in ("ratings", "movies")]
    input_args.append(f"--model={tmp_path}/model")
    batch_args = [f"--users={tmp_path}/users.csv", f"--output={tmp_path}"]
    cli.main(
        ["batch", *input_args, *batch_args, "--rank=3", "--iterations=2", "-k", "1"]
    )
    assert load_model(spark, f"{tmp_path}/model").rank == 3
    (top_recommendation,) = Table(spark, tmp_path / "recommendations").read().collect()

    capsys.readouterr()
    cli.main(["user", "4", *input_args])
    assert f"|4|1|{top_recommendation.movie_id}|" in capsys.readouterr().out.replace(
        " ", ""
    )

    page_args = ["page", *input_args[1:], f"--log={tmp_path}/responses"]
    cli.main([*page_args, " 4 ", "-k", "12"])
    assert "Sin descripción disponible." in capsys.readouterr().out
    cli.main([*page_args, "four"])
    assert "bad_user_id" in capsys.readouterr().out
