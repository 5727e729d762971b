from resultframe.cli import main

main()
