"""Entry point for `python -m sensorloom` and `spark-submit sensorloom/__main__.py`."""

from sensorloom.cli import main

main()
