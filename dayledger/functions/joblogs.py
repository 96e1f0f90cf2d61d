"""Patterns read out of job-submit output and driver status polls.

All matching is case-sensitive, as the launcher's log output is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayledger.functions.json import strip_space

# Regular expressions for the ids a submit command prints.
APPLICATION_ID = r"application[0-9_]+"
DRIVER_POD = r"pod name: (.+?-[a-z0-9]+-driver)"
EXIT_CODE = r"Exit code: ([0-9]+)"
DRIVER_ID = r"driver-[0-9-]+"

# Driver states after which status tracking stops.
TERMINAL_STATES = ["FINISHED", "UNKNOWN", "KILLED", "FAILED", "ERROR"]
INITIAL_STATE = "SUBMITTED"
# Tracking gives up at this many failed status polls.
MAX_FAILED_POLLS = 11

MODES = ["yarn_cluster", "kubernetes", "standalone_cluster", "other"]
DEFAULT_MASTER = "yarn"


def run_mode(master: Column, deploy_mode: Column) -> Column:
    """Which log patterns apply: first that holds of yarn_cluster,
    kubernetes, standalone_cluster, else other. A NULL master means yarn."""
    m = F.coalesce(master, F.lit(DEFAULT_MASTER))
    cluster = F.coalesce(deploy_mode == "cluster", F.lit(False))
    return (
        F.when(m.contains("yarn") & cluster, "yarn_cluster")
        .when(m.contains("k8s"), "kubernetes")
        .when(m.contains("spark://") & cluster, "standalone_cluster")
        .otherwise("other")
    )


def application_id(line: Column) -> Column:
    """First application id in a line, NULL if none."""
    return F.when(line.contains("application"), F.regexp_substr(line, F.lit(APPLICATION_ID)))


def driver_pod(line: Column) -> Column:
    """Driver pod name after 'pod name: ', NULL if none."""
    return F.when(
        line.contains("pod name: "), F.nullif(F.regexp_extract(line, DRIVER_POD, 1), F.lit(""))
    )


def exit_code(line: Column) -> Column:
    """Exit code after 'Exit code: ', NULL if none or too large."""
    return F.when(
        line.contains("Exit code: "),
        F.nullif(F.regexp_extract(line, EXIT_CODE, 1), F.lit("")).try_cast("int"),
    )


def driver_id(line: Column) -> Column:
    """First standalone driver id in a line, NULL if none."""
    return F.when(line.contains("driver-"), F.regexp_substr(line, F.lit(DRIVER_ID)))


def is_state_line(line: Column) -> Column:
    """True when a poll line reports the driver state."""
    return line.contains("driverState")


def driver_state(line: Column) -> Column:
    """State of a ``"driverState" : "RUNNING",`` line: the second ``' : '``
    field of the stripped line without commas or double quotes, stripped
    again; NULL when the line has no ``' : '``."""
    second = F.get(F.split(strip_space(line), " : "), 1)
    return strip_space(F.translate(second, ',"', ""))


def is_terminal(state: Column) -> Column:
    """True for a state at which status tracking stops; NULL counts as not terminal."""
    return F.coalesce(state.isin(*TERMINAL_STATES), F.lit(False))
