"""Entry point for running corpus jobs with ``python -m fitloom.llm`` or ``spark-submit``."""

from fitloom.llm.cli import main

if __name__ == "__main__":
    main()
