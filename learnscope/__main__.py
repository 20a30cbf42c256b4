"""Entry point for ``python -m learnscope`` and for ``spark-submit``."""

from learnscope.cli import main

if __name__ == "__main__":
    main()
