"""Build traversals from a declarative, JSON-compatible format.

A chain is a list of steps, and each step is a list of a method name followed by its arguments. A
trailing mapping holds keyword arguments, except in `match`, where mappings are clauses (see
`patterns`). Tagged mappings encode values that JSON cannot represent:

    {"steps": [["out", "owns"], ["count"]]}     a sub-traversal (standalone if it has a start step)
    {"test": ["between", 4, 16]}                a predicate
    {"named": "owner"}                          a reference to an alias
    {"named": ["owner", "name"]}                a value looked up on an aliased element

The predicates `and`, `or` and `not` take other predicates as operands.

Names that are Python keywords need no trailing underscore: `in`, `as`, `is`, `not`, `and`, `or`.
Path tracking is enabled from the start of any chain that contains a path step.
"""

import keyword
from collections.abc import Callable, Sequence
from typing import Any

from quadweave.traversal import predicates
from quadweave.traversal.source import Traversal, TraversalSource
from quadweave.traversal.traversers import Named

Chain = Sequence[Sequence[Any]]

_PATH_STEPS = {"path", "simple_path", "cyclic_path"}


def _is_tagged_argument(value: Any) -> bool:
    return isinstance(value, dict) and list(value) in (["steps"], ["test"], ["named"])


def _is_public_method(cls: type, name: str) -> bool:
    return not name.startswith("_") and callable(getattr(cls, name, None))


def _is_start_step(name: str) -> bool:
    return _is_public_method(TraversalSource, name) and not _is_public_method(
        Traversal, name
    )


def _split_arguments(args: Sequence[Any]) -> tuple[Sequence[Any], dict[str, Any]]:
    """Split a step's arguments into positional and keyword arguments."""
    has_kwargs = (
        bool(args) and isinstance(args[-1], dict) and not _is_tagged_argument(args[-1])
    )
    return (args[:-1], args[-1]) if has_kwargs else (args, {})


def _collect_step_names(value: Any) -> set[str]:
    """Recursively collect the names of all steps in an argument."""
    if isinstance(value, list):
        return set().union(*map(_collect_step_names, value))
    if not isinstance(value, dict):
        return set()
    steps = value["steps"] if list(value) == ["steps"] else [[None, *value.values()]]
    nested_names = (_collect_step_names(arg) for _, *args in steps for arg in args)
    return {name for name, *_ in steps}.union(*nested_names)


def _with_path_tracking(chain: Chain) -> Chain:
    """Insert `with_path` after the start step if the chain needs path tracking and lacks it."""
    step_names = _collect_step_names({"steps": chain})
    if step_names & _PATH_STEPS and "with_path" not in step_names:
        return [*chain[:1], ["with_path"], *chain[1:]]
    return chain


def build_traversal(source: TraversalSource, chain: Chain) -> Traversal:
    """Build a traversal by applying the steps of `chain` to `source`."""

    def parse_arg(value: Any) -> Any:
        if isinstance(value, list):
            return [parse_arg(item) for item in value]
        if not _is_tagged_argument(value):
            return (
                {k: parse_arg(v) for k, v in value.items()}
                if isinstance(value, dict)
                else value
            )
        if "named" in value:
            reference = parse_arg(value["named"])
            return (
                Named(*reference) if isinstance(reference, list) else Named(reference)
            )
        if "test" in value:
            name, *operands = value["test"]
            if name not in predicates.PREDICATES_BY_NAME:
                raise ValueError(f"unknown test {name!r}")
            return invoke(predicates.PREDICATES_BY_NAME[name], operands)
        steps = value["steps"]
        if steps and _is_start_step(steps[0][0]):
            return apply_steps(source, _with_path_tracking(steps))
        return lambda start: apply_steps(start, steps)

    def invoke(func: Callable[..., Any], raw_args: Sequence[Any]) -> Any:
        args, kwargs = _split_arguments(raw_args)
        return func(
            *map(parse_arg, args), **{k: parse_arg(v) for k, v in kwargs.items()}
        )

    def apply_steps(current: Any, steps: Chain) -> Any:
        for name, *args in steps:
            method_name = f"{name}_" if keyword.iskeyword(name) else name
            is_chainable = isinstance(current, (Traversal, TraversalSource))
            if not is_chainable or not _is_public_method(type(current), method_name):
                raise ValueError(f"the step {name!r} is unknown or cannot stand here")
            current = invoke(
                getattr(current, method_name), [*args, {}] if name == "match" else args
            )
        return current

    result = apply_steps(source, _with_path_tracking(chain))
    if not isinstance(result, Traversal):
        raise ValueError("a chain must end with a traversal step")
    return result
