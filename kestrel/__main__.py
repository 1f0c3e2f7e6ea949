import sys

from kestrel.cli import main

main(sys.argv[1:])
