from postkin.cli import main

main()
