"""Map command-line flags to job arguments."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

REQUIRED = object()


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


@dataclass(frozen=True)
class Option:
    """A CLI flag bound to a job's ``parameter``. The type is inferred from ``default``; ``opener`` loads a path."""

    parameter: str
    flag: str
    meaning: str
    default: Any = REQUIRED
    choices: Sequence[str] | None = None
    opener: Callable[[SparkSession, str], Any] | None = None

    def add_to(self, parser: argparse.ArgumentParser) -> None:
        kwargs = {"help": self.meaning, "default": self.default}
        if self.default is REQUIRED:
            kwargs |= {"required": True}
        elif isinstance(self.default, dict):
            kwargs |= {"type": _parse_key_value, "nargs": "+", "metavar": "KEY=VALUE"}
        elif isinstance(self.default, tuple):
            kwargs |= {
                "type": type(self.default[0]),
                "nargs": "+",
                "help": f"{self.meaning} (default: %(default)s)",
            }
        elif self.default is not None:
            kwargs |= {
                "type": type(self.default),
                "help": f"{self.meaning} (default: %(default)s)",
            }
        parser.add_argument(
            self.flag, dest=self.parameter, choices=self.choices, **kwargs
        )

    def value(self, args: argparse.Namespace, spark: SparkSession) -> Any:
        value = getattr(args, self.parameter)
        if isinstance(self.default, dict):
            return dict(value)
        return self.opener(spark, value) if self.opener else value


@dataclass(frozen=True)
class OptionGroup:
    """A group of CLI flags combined into a single job argument, such as model settings."""

    parameter: str
    build: Callable[..., Any]
    options: Sequence[Option]

    def add_to(self, parser: argparse.ArgumentParser) -> None:
        for option in self.options:
            option.add_to(parser)

    def value(self, args: argparse.Namespace, spark: SparkSession) -> Any:
        return self.build(
            **{option.parameter: option.value(args, spark) for option in self.options}
        )
