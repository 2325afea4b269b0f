import sys

from ormeau.cli import main

sys.exit(main())
