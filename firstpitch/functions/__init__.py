"""Column expressions shared by every job (all JVM-side, no Python UDFs)."""

from firstpitch.functions.columns import *
