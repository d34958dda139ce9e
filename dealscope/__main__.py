"""Run a scheduled job: ``python -m dealscope <command> ...`` (see ``dealscope.cli``)."""

import sys

from dealscope.cli import main

sys.exit(main())
