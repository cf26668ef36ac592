from reelindex.cli import main

main()
