"""Entry point for ``python -m seqsieve`` and ``spark-submit``."""

from seqsieve.cli import main

if __name__ == "__main__":
    main()
