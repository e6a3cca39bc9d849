"""Configuration for a release run."""

import json
import re
from collections.abc import Mapping
from dataclasses import MISSING, dataclass, field, fields
from typing import Any

from assaymill.plans import jobs
from assaymill.plans.stages import EXPORTS, STAGES
from assaymill.schemas import require_known
from assaymill.sources.partitioning import AUTO

# Supported structure inputs: a table of records, a table of delivered files,
# a directory of small files, or plain or gzipped files of any size.
STRUCTURE_INPUTS = ("sdf_records", "sdf_files", "landing", "sdf")
INPUTS = (
    *STRUCTURE_INPUTS,
    "database",
    "activities",
    "assays",
    "targets",
    "unit_factors",
    "labels",
    "screen_compounds",
    "screen_results",
    "key_patterns",
    "cluster_mapping",
    "merged_data",
)
_NON_NUMERIC_SETTINGS = [("num_shards", None), ("num_partitions", AUTO)]


def _require(condition: object, message: str) -> None:
    if not condition:
        raise ValueError(f"bad configuration: {message}")


def _is_non_empty_string(value: object) -> bool:
    return isinstance(value, str) and bool(value)


def _matches_default_type(value: object, default: object) -> bool:
    """Check that an override matches its default's type. Numbers must be positive."""
    match default:
        case bool():
            return isinstance(value, bool)
        case int():
            return type(value) is int and value > 0
        case float():
            return type(value) in (int, float) and value > 0
        case list():
            return isinstance(value, list | tuple) and all(
                map(_is_non_empty_string, value)
            )
    return _is_non_empty_string(value)


@dataclass(frozen=True)
class RunConfig:
    """Input paths, output locations and stage settings for a run.

    ``inputs`` maps the names in ``INPUTS`` to paths, which may contain a ``{release}``
    placeholder. Measurements come from a published ``database`` or from ``activities``,
    which are used as is if ``assays`` and ``targets`` are not provided. If ``labels`` is
    set, e.g. to one side of a temporal split, no measurements are read. If
    ``merged_data`` points to an earlier merge output, the run starts at featurisation.

    ``cumulative`` means the input tables contain multiple releases, and the run reads
    those up to its own; ``sdf_files`` may then be combined with another structure input.
    ``merge_release`` and ``merge_screen`` enable or disable the two sources.
    ``user_group`` adds a feature group from the registry specified by ``plugins``.

    ``num_shards=None`` disables sharding, and ``num_partitions`` may be ``"auto"``.
    ``stages`` maps stage names to arguments that override the run-level settings.
    """

    run_id: str
    run_root: str
    inputs: Mapping[str, str]
    results_root: str | None = None
    release: int = jobs.RELEASE
    cumulative: bool = False
    merge_release: bool = True
    merge_screen: bool = False
    plugins: str | None = None
    user_group: str | None = None
    num_shards: int | None = jobs.NUM_SHARDS
    num_partitions: int | str = jobs.NUM_PARTITIONS
    retries: int = 1
    retry_delay_seconds: int = 10
    stages: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        is_valid_id = _is_non_empty_string(self.run_id) and re.fullmatch(
            r"[^\W_][\w.+-]*", self.run_id
        )
        _require(is_valid_id, "run_id must be a plain folder name")
        _require(_is_non_empty_string(self.run_root), "run_root must be a path")
        if self.results_root is not None:
            _require(
                _is_non_empty_string(self.results_root), "results_root must be a path"
            )
            roots_differ = self.results_root.rstrip("/") != self.run_root.rstrip("/")
            _require(roots_differ, "results_root must differ from run_root")
        for name in ("release", "num_shards", "num_partitions"):
            value = getattr(self, name)
            is_sentinel = (name, value) in _NON_NUMERIC_SETTINGS
            _require(
                is_sentinel or _matches_default_type(value, 1),
                f"{name} must be a positive integer",
            )
        for name in ("cumulative", "merge_release", "merge_screen"):
            _require(
                _matches_default_type(getattr(self, name), True),
                f"{name} must be true or false",
            )
        _require(self.merge_release or self.merge_screen, "no source is switched on")
        both_set = _is_non_empty_string(self.plugins) and _is_non_empty_string(
            self.user_group
        )
        neither_set = self.plugins is None and self.user_group is None
        _require(both_set or neither_set, "plugins and user_group go together")
        for name in ("retries", "retry_delay_seconds"):
            value = getattr(self, name)
            _require(type(value) is int and value >= 0, f"{name} must be 0 or more")
        self._check_inputs()
        self._check_overrides()

    def _check_inputs(self) -> None:
        _require(isinstance(self.inputs, Mapping), "inputs must map names to paths")
        require_known(self.inputs, INPUTS, "input")
        _require(
            all(map(_is_non_empty_string, self.inputs.values())), "inputs must be paths"
        )
        structure_inputs = [name for name in STRUCTURE_INPUTS if name in self.inputs]
        if self.cumulative and "sdf_files" in structure_inputs:
            structure_inputs.remove("sdf_files")
        _require(len(structure_inputs) <= 1, f"give only one of {structure_inputs}")

    def _check_overrides(self) -> None:
        _require(isinstance(self.stages, Mapping), "stages must map names to arguments")
        require_known(self.stages, STAGES, "stage")
        for stage, overrides in self.stages.items():
            defaults = STAGES[stage].defaults
            _require(isinstance(overrides, Mapping), f"{stage} must hold arguments")
            require_known(overrides, defaults, f"argument of {stage}")
            for name, value in overrides.items():
                is_auto = (name, value) == ("num_partitions", AUTO)
                is_valid = is_auto or _matches_default_type(value, defaults[name])
                _require(is_valid, f"{stage}.{name} is {value!r}")

    @classmethod
    def from_json(cls, text: str) -> "RunConfig":
        """Parse and validate a JSON object whose keys are this class's fields."""
        settings = json.loads(text)
        _require(isinstance(settings, dict), "it must be a JSON object")
        require_known(settings, [f.name for f in fields(cls)], "setting")
        for f in fields(cls):
            has_default = f.default is not MISSING or f.default_factory is not MISSING
            _require(has_default or f.name in settings, f"{f.name} is missing")
        return cls(**settings)

    @property
    def run_dir(self) -> str:
        """The directory that contains all outputs of the run."""
        return f"{self.run_root.rstrip('/')}/{self.run_id}"

    @property
    def results_dir(self) -> str:
        """The directory the completed run is published to."""
        _require(self.results_root, "results_root is needed to publish")
        return f"{self.results_root.rstrip('/')}/{self.run_id}"

    @property
    def exports(self) -> tuple[str, ...]:
        """The stages that write the run's training records."""
        return (*EXPORTS, "export_records_user") if self.user_group else EXPORTS

    def input_path(self, name: str) -> str | None:
        """Return an input's path for this release, or None if it is not configured."""
        path = self.inputs.get(name)
        return path and path.replace("{release}", str(self.release))

    def output_path(self, stage: str) -> str:
        """Return the path of a stage's output artefact."""
        return f"{self.run_dir}/{STAGES[stage].artefact.format(release=self.release)}"

    def options(self, stage: str) -> dict[str, Any]:
        """Return the run-level settings a stage accepts, merged with its overrides."""
        shared_names = ("release", "num_shards", "num_partitions", "plugins")
        run_options = {
            n: getattr(self, n) for n in shared_names if n in STAGES[stage].defaults
        }
        return run_options | dict(self.stages.get(stage, {}))
