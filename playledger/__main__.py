import sys

from playledger.cli import main

sys.exit(main())
