import pytest

from cohortloom import Criteria, Lab, Outcome, Study
from cohortloom.cli import main
from cohortloom.study import read_study
from tests.support import assert_rows

STUDY_FILE = """
lookback_days = 0
labs = [{ itemid = 51301, name = "White Blood Cells" }]

[outcome]
label = "target_other"
phrase = "UNRELATED"

[criteria]
min_age = 10
"""


@pytest.fixture
def study_file(tmp_path):
    (tmp_path / "study.toml").write_text(STUDY_FILE)
    return str(tmp_path / "study.toml")


def test_study_file_overrides_only_specified_fields(study_file):
    assert read_study(study_file) == Study(
        outcome=Outcome("target_other", "UNRELATED"),
        labs=(Lab(51301, "White Blood Cells"),),
        lookback_days=0,
        criteria=Criteria(min_age=10),
    )


def test_invalid_study_parameters_are_rejected():
    with pytest.raises(ValueError, match="target_"):
        Outcome("afib", "atrial fibrillation")
    with pytest.raises(ValueError, match="distinct names"):
        Study(labs=(Lab(1, "RDW"), Lab(2, "rdw")))


def test_query_command_uses_study_file_and_saves_result(
    spark, example, study_file, tmp_path
):
    output_path = str(tmp_path / "result")
    options = ["--input", example, "--study", study_file, "--save", output_path]
    assert main(["query", "lab_feature_matrix", *options]) == 0
    result_df = spark.read.parquet(output_path).select(
        "subject_id", "target_other", "white_blood_cells"
    )
    assert_rows(result_df, [(1, 0, 7.0), (2, 1, None), (3, 0, None)])


def test_unknown_study_key_is_reported_by_name(tmp_path, capsys):
    (tmp_path / "study.toml").write_text("lookback = 3")
    with pytest.raises(SystemExit):
        main(
            [
                "query",
                "patient_index",
                "--input",
                "x",
                "--study",
                str(tmp_path / "study.toml"),
            ]
        )
    assert "'lookback'" in capsys.readouterr().err


def test_missing_input_is_reported_without_a_traceback(spark, tmp_path, caplog):
    assert main(["vocabulary", str(tmp_path), "--store", str(tmp_path / "store")]) == 1
    assert "CONCEPT.csv is missing" in caplog.text


def test_list_command_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "patient_index: Anchor each person" in capsys.readouterr().out
