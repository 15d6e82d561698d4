import sys

from crease.cli import main

sys.exit(main())
