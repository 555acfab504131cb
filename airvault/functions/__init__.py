"""Column expressions: time conversion, path building and parsing, display text."""

from airvault.functions.expressions import *
