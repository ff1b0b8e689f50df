"""Entry point for ``python -m vivier`` and ``spark-submit vivier/__main__.py``."""

from vivier.cli import main

if __name__ == "__main__":
    main()
